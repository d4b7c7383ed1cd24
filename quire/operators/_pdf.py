"""Minimal PDF reading and page-prefix writing, run inside Spark tasks.

The jobs in this package only ever need two facts about a PDF: how many
leaf pages its newest revision has, and a new file holding the first N of
those pages.  This module does exactly that, from the published file format
(ISO 32000-1, sections 7.3 to 7.7), with the Python standard library only:

* the cross-reference data is followed from the last ``startxref`` back
  through ``/Prev`` (newest entry wins), for classic tables, cross-reference
  streams and hybrid files, and compressed object streams are unpacked;
* pages are counted by walking the page tree from the catalog, never by
  searching the bytes, so deleted pages, compressed objects and page text
  that happens to say ``/Type /Page`` change nothing;
* a trimmed copy keeps the chosen pages with their inherited attributes
  pushed down, copies only objects those pages reach (never a dropped page
  or anything reached only through one), and is written byte-for-byte
  deterministically so a retried task produces the same file.

Anything the routine cannot read raises :class:`PdfError`; callers turn it
into an error row.  Encrypted files are refused unless the caller asks to
open those whose user password is empty (RC4 and AES-128, revisions 2 to 4).
"""

from __future__ import annotations

import hashlib
import mmap
import re
import zlib

__all__ = ["PdfError", "count_pages", "trim", "Document"]


class PdfError(Exception):
    """The bytes are not a PDF this routine can read."""


class Ref:
    __slots__ = ("num", "gen")

    def __init__(self, num: int, gen: int):
        self.num = num
        self.gen = gen

    def __eq__(self, other):
        return isinstance(other, Ref) and other.num == self.num and other.gen == self.gen

    def __hash__(self):
        return hash((self.num, self.gen))

    def __repr__(self):
        return f"Ref({self.num}, {self.gen})"


class Name(str):
    """A PDF name, stored without its leading slash."""


class Real(float):
    """A PDF real number that remembers its source text for faithful output."""

    raw: bytes

    def __new__(cls, raw: bytes):
        text = raw
        if text.startswith((b"+.", b"-.")):
            text = text[:1] + b"0" + text[1:]
        elif text.startswith(b"."):
            text = b"0" + text
        if text.endswith(b"."):
            text += b"0"
        obj = float.__new__(cls, text)
        obj.raw = raw
        return obj


class String(bytes):
    """A PDF string object (literal or hexadecimal), as raw bytes."""


class Stream:
    __slots__ = ("dict", "raw")

    def __init__(self, d: dict, raw: bytes):
        self.dict = d
        self.raw = raw


class _Keyword(str):
    pass


_ws_re = re.compile(rb"(?:[ \t\r\n\x0c\x00]+|%[^\r\n]*)+")
_hex_name_re = re.compile(rb"#([0-9A-Fa-f]{2})")
_int_re = re.compile(rb"\d+")
_obj_hdr_re = re.compile(rb"(\d+)[ \t\r\n\x0c\x00]+(\d+)[ \t\r\n\x0c\x00]+obj")
_obj_scan_re = re.compile(rb"(?<![0-9])(\d+)[ \t\r\n\x0c\x00]+(\d+)[ \t\r\n\x0c\x00]+obj(?![A-Za-z])")
_ESCAPES = {ord("n"): b"\n", ord("r"): b"\r", ord("t"): b"\t", ord("b"): b"\b",
            ord("f"): b"\f", ord("("): b"(", ord(")"): b")", ord("\\"): b"\\"}


def _skip_ws(buf: bytes, pos: int) -> int:
    m = _ws_re.match(buf, pos)
    return m.end() if m else pos


def _parse_literal(buf: bytes, pos: int):
    # pos points just after the opening parenthesis
    out = bytearray()
    depth = 1
    n = len(buf)
    while pos < n:
        c = buf[pos]
        if c == 0x5C:  # backslash
            pos += 1
            if pos >= n:
                break
            e = buf[pos]
            if e in _ESCAPES:
                out += _ESCAPES[e]
                pos += 1
            elif 0x30 <= e <= 0x37:
                j = pos
                while j < n and j < pos + 3 and 0x30 <= buf[j] <= 0x37:
                    j += 1
                out.append(int(buf[pos:j], 8) & 0xFF)
                pos = j
            elif e == 0x0D:
                pos += 2 if buf[pos + 1:pos + 2] == b"\n" else 1
            elif e == 0x0A:
                pos += 1
            else:
                out.append(e)
                pos += 1
            continue
        if c == 0x28:
            depth += 1
        elif c == 0x29:
            depth -= 1
            if depth == 0:
                return String(bytes(out)), pos + 1
        out.append(c)
        pos += 1
    raise PdfError("unterminated string")


_REG = rb"[^\x00\t\n\x0c\r ()<>\[\]{}/%]"
_TOKEN = re.compile(
    rb"(?:[\x00\t\n\x0c\r ]+|%[^\r\n]*)*(?:"
    rb"(?P<ref>(?P<rnum>\d+)[\x00\t\n\x0c\r ]+(?P<rgen>\d+)[\x00\t\n\x0c\r ]+R(?!" + _REG + rb"))"
    rb"|(?P<num>[+-]?(?:\d+\.?\d*|\.\d+))"
    rb"|(?P<name>/" + _REG + rb"*)"
    rb"|(?P<dopen><<)|(?P<dclose>>>)|(?P<aopen>\[)|(?P<aclose>\])"
    rb"|(?P<lit>\()|(?P<hex><[^>]*>)"
    rb"|(?P<kw>" + _REG + rb"+))")
_KEYWORDS = {b"true": True, b"false": False, b"null": None}
# A dictionary whose first key says it is a page leaf.
_LEAF_RE = re.compile(rb"[\x00\t\n\x0c\r ]*<<[\x00\t\n\x0c\r ]*/Type[\x00\t\n\x0c\r ]*/Page"
                      rb"(?=[\x00\t\n\x0c\r /<>\[\]()%])")


def parse_object(buf: bytes, pos: int, depth: int = 0):
    """Parse one direct object at ``pos``; returns (object, next position).

    One regular expression yields each token; arrays and dictionaries are
    built on an explicit stack, so nesting costs no Python recursion.
    """
    stack: list = []  # entries: [list] for arrays, [dict, pending key] for dictionaries
    match = _TOKEN.match
    n = len(buf)
    while True:
        m = match(buf, pos)
        if m is None:
            raise PdfError("unexpected end of data" if pos >= n else "unexpected delimiter")
        kind = m.lastgroup
        pos = m.end()
        if kind == "name":
            raw = m[kind]
            if b"#" in raw:
                raw = _hex_name_re.sub(lambda h: bytes([int(h.group(1), 16)]), raw)
            value = Name(raw[1:], "latin-1")
            if stack and len(top := stack[-1]) == 2 and top[1] is None:
                top[1] = value
                continue
        elif kind == "num":
            tok = m[kind]
            value = Real(tok) if b"." in tok else int(tok)
        elif kind == "ref":
            value = Ref(int(m["rnum"]), int(m["rgen"]))
        elif kind == "dopen" or kind == "aopen":
            stack.append([{}, None] if kind == "dopen" else [[]])
            continue
        elif kind == "dclose":
            if not stack or len(stack[-1]) != 2 or stack[-1][1] is not None:
                raise PdfError("unbalanced dictionary")
            value = stack.pop()[0]
        elif kind == "aclose":
            if not stack or len(stack[-1]) != 1:
                raise PdfError("unbalanced array")
            value = stack.pop()[0]
        elif kind == "lit":
            value, pos = _parse_literal(buf, pos)
        elif kind == "hex":
            digits = re.sub(rb"[^0-9A-Fa-f]", b"", m.group(kind)[1:-1])
            if len(digits) % 2:
                digits += b"0"
            value = String(bytes.fromhex(digits.decode("ascii")))
        else:
            kw = m.group(kind)
            value = _KEYWORDS[kw] if kw in _KEYWORDS else _Keyword(kw.decode("latin-1"))
        if not stack:
            return value, pos
        top = stack[-1]
        if len(top) == 1:
            top[0].append(value)
        elif top[1] is None:
            if not isinstance(value, Name):
                raise PdfError("dictionary key is not a name")
            top[1] = value
        else:
            top[0][top[1]] = value
            top[1] = None


# --------------------------------------------------------------------------
# stream filters

def _inflate(data: bytes, limit: int | None) -> bytes:
    d = zlib.decompressobj()
    try:
        out = d.decompress(data, limit or 0)
    except zlib.error as e:
        raise PdfError(f"bad compressed stream ({e})") from None
    if limit and d.unconsumed_tail:
        raise PdfError("compressed stream expands beyond the limit")
    return out


def _unpredict(data: bytes, parms: dict) -> bytes:
    predictor = parms.get("Predictor", 1) if isinstance(parms, dict) else 1
    if not isinstance(predictor, int) or predictor == 1:
        return data
    colors = parms.get("Colors", 1)
    bpc = parms.get("BitsPerComponent", 8)
    columns = parms.get("Columns", 1)
    if not all(isinstance(v, int) and v > 0 for v in (colors, bpc, columns)):
        raise PdfError("bad predictor parameters")
    bpp = max(1, colors * bpc // 8)
    rowlen = (colors * bpc * columns + 7) // 8
    if predictor == 2:
        out = bytearray(data)
        for start in range(0, len(out), rowlen):
            for i in range(start + bpp, min(start + rowlen, len(out))):
                out[i] = (out[i] + out[i - bpp]) & 0xFF
        return bytes(out)
    if predictor < 10:
        raise PdfError("unsupported predictor")
    out = bytearray()
    prev = bytearray(rowlen)
    step = rowlen + 1
    for start in range(0, len(data) - rowlen, step):
        ft = data[start]
        row = bytearray(data[start + 1:start + step])
        if ft == 1:
            for i in range(bpp, rowlen):
                row[i] = (row[i] + row[i - bpp]) & 0xFF
        elif ft == 2:
            for i in range(rowlen):
                row[i] = (row[i] + prev[i]) & 0xFF
        elif ft == 3:
            for i in range(rowlen):
                left = row[i - bpp] if i >= bpp else 0
                row[i] = (row[i] + ((left + prev[i]) >> 1)) & 0xFF
        elif ft == 4:
            for i in range(rowlen):
                a = row[i - bpp] if i >= bpp else 0
                b = prev[i]
                c = prev[i - bpp] if i >= bpp else 0
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
                row[i] = (row[i] + pred) & 0xFF
        elif ft != 0:
            raise PdfError("bad PNG predictor row")
        out += row
        prev = row
    return bytes(out)


def _decode(stream: Stream, doc: "Document") -> bytes:
    filters = doc.resolve(stream.dict.get("Filter"))
    parms = doc.resolve(stream.dict.get("DecodeParms"))
    if filters is None:
        filters, parms = [], []
    elif not isinstance(filters, list):
        filters, parms = [filters], [parms]
    elif not isinstance(parms, list):
        parms = [parms] * len(filters)
    data = stream.raw
    for f, p in zip(filters, parms + [None] * (len(filters) - len(parms))):
        p = doc.resolve(p)
        if f in ("FlateDecode", "Fl"):
            data = _unpredict(_inflate(data, doc.max_inflate), p or {})
        elif f in ("ASCIIHexDecode", "AHx"):
            digits = re.sub(rb"[^0-9A-Fa-f]", b"", data.split(b">")[0])
            data = bytes.fromhex((digits + b"0" * (len(digits) % 2)).decode("ascii"))
        else:
            raise PdfError(f"unsupported filter {f}")
    return data


# --------------------------------------------------------------------------
# encryption (empty user password only)

_PAD = bytes.fromhex("28bf4e5e4e758a4164004e56fffa01082e2e00b6d0683e802f0ca9fe6453697a")


def _rc4(key: bytes, data: bytes) -> bytes:
    s = list(range(256))
    j = 0
    for i in range(256):
        j = (j + s[i] + key[i % len(key)]) & 0xFF
        s[i], s[j] = s[j], s[i]
    out = bytearray(len(data))
    i = j = 0
    for k, byte in enumerate(data):
        i = (i + 1) & 0xFF
        j = (j + s[i]) & 0xFF
        s[i], s[j] = s[j], s[i]
        out[k] = byte ^ s[(s[i] + s[j]) & 0xFF]
    return bytes(out)


def _xtime(a: int) -> int:
    return ((a << 1) ^ 0x1B) & 0xFF if a & 0x80 else a << 1


def _gmul(a: int, b: int) -> int:
    r = 0
    while b:
        if b & 1:
            r ^= a
        a = _xtime(a)
        b >>= 1
    return r


_AES: dict = {}


def _aes_tables():
    """AES S-boxes and InvMixColumns products, derived from the field rule
    (multiplicative inverse in GF(2^8), then the affine map of FIPS-197)."""
    if not _AES:
        exp, log = [0] * 255, [0] * 256
        x = 1
        for i in range(255):
            exp[i] = x
            log[x] = i
            x = _gmul(x, 3)
        sbox = []
        for a in range(256):
            v = exp[(255 - log[a]) % 255] if a else 0
            s = v
            for i in range(1, 5):
                s ^= ((v << i) | (v >> (8 - i))) & 0xFF
            sbox.append(s ^ 0x63)
        inv = [0] * 256
        for a, v in enumerate(sbox):
            inv[v] = a
        _AES.update(sbox=sbox, inv=inv,
                    **{f"m{k}": [_gmul(a, k) for a in range(256)] for k in (9, 11, 13, 14)})
    return _AES


def _aes_round_keys(key: bytes) -> list:
    t = _aes_tables()
    words = [list(key[i:i + 4]) for i in range(0, 16, 4)]
    rcon = 1
    for i in range(4, 44):
        w = list(words[i - 1])
        if i % 4 == 0:
            w = [t["sbox"][b] for b in w[1:] + w[:1]]
            w[0] ^= rcon
            rcon = _xtime(rcon)
        words.append([a ^ b for a, b in zip(words[i - 4], w)])
    return [sum(words[4 * r:4 * r + 4], []) for r in range(11)]


def _aes_decrypt_block(block: bytes, keys: list) -> list:
    t = _aes_tables()
    inv, m9, m11, m13, m14 = t["inv"], t["m9"], t["m11"], t["m13"], t["m14"]
    s = [b ^ k for b, k in zip(block, keys[10])]
    for rnd in range(9, -1, -1):
        # inverse ShiftRows and SubBytes, then the round key
        s = [inv[s[r + 4 * ((c - r) % 4)]] for c in range(4) for r in range(4)]
        s = [b ^ k for b, k in zip(s, keys[rnd])]
        if rnd:
            out = []
            for c in range(0, 16, 4):
                a0, a1, a2, a3 = s[c:c + 4]
                out += [m14[a0] ^ m11[a1] ^ m13[a2] ^ m9[a3],
                        m9[a0] ^ m14[a1] ^ m11[a2] ^ m13[a3],
                        m13[a0] ^ m9[a1] ^ m14[a2] ^ m11[a3],
                        m11[a0] ^ m13[a1] ^ m9[a2] ^ m14[a3]]
            s = out
    return s


def _aes_cbc_decrypt(key: bytes, data: bytes) -> bytes:
    """AES-128-CBC with the IV in the first block and PKCS#5 padding."""
    if len(key) != 16 or len(data) < 32 or len(data) % 16:
        raise PdfError("bad AES data")
    keys = _aes_round_keys(key)
    out = bytearray()
    prev = data[:16]
    for i in range(16, len(data), 16):
        block = data[i:i + 16]
        out += bytes(a ^ b for a, b in zip(_aes_decrypt_block(block, keys), prev))
        prev = block
    pad = out[-1]
    return bytes(out[:-pad]) if 1 <= pad <= 16 else bytes(out)


class _Decryptor:
    """Standard security handler, revisions 2-4, opened with the empty password."""

    def __init__(self, enc: dict, trailer: dict):
        if enc.get("Filter") != "Standard":
            raise PdfError("file is encrypted")
        v = enc.get("V", 0)
        r = enc.get("R")
        if r not in (2, 3, 4):
            raise PdfError("file is encrypted")
        length = enc.get("Length", 40) if v in (2, 3) else 40 if v == 1 else 128
        if not isinstance(length, int) or length % 8 or not 40 <= length <= 128:
            raise PdfError("file is encrypted")
        o, u, p = enc.get("O"), enc.get("U"), enc.get("P", 0)
        if not isinstance(o, bytes) or not isinstance(u, bytes) or not isinstance(p, int) \
                or isinstance(p, bool):
            raise PdfError("bad encryption dictionary")
        ids = trailer.get("ID")
        first_id = bytes(ids[0]) if isinstance(ids, list) and ids and isinstance(ids[0], bytes) else b""
        self.aes = False
        if v == 4:
            cf = enc.get("CF") or {}
            stmf = enc.get("StmF", "Identity")
            method = (cf.get(stmf) or {}).get("CFM") if isinstance(cf, dict) else None
            self.aes = method == "AESV2"
            if method not in ("V2", "AESV2"):
                raise PdfError("file is encrypted")
        encrypt_meta = enc.get("EncryptMetadata", True) is not False
        h = hashlib.md5(_PAD + o[:32] + (p & 0xFFFFFFFF).to_bytes(4, "little") + first_id)
        if r >= 4 and not encrypt_meta:
            h.update(b"\xff\xff\xff\xff")
        key = h.digest()
        n = length // 8 if r >= 3 else 5
        if r >= 3:
            for _ in range(50):
                key = hashlib.md5(key[:n]).digest()
        key = key[:n]
        if r == 2:
            ok = _rc4(key, _PAD) == u[:32]
        else:
            x = _rc4(key, hashlib.md5(_PAD + first_id).digest())
            for i in range(1, 20):
                x = _rc4(bytes(b ^ i for b in key), x)
            ok = x[:16] == u[:16]
        if not ok:
            raise PdfError("file is encrypted and needs a password")
        self.key = key

    def object_key(self, num: int, gen: int) -> bytes:
        k = self.key + num.to_bytes(3, "little") + gen.to_bytes(2, "little")
        if self.aes:
            k += b"sAlT"
        return hashlib.md5(k).digest()[: min(16, len(self.key) + 5)]

    def decrypt(self, data: bytes, num: int, gen: int) -> bytes:
        k = self.object_key(num, gen)
        return _aes_cbc_decrypt(k, data) if self.aes else _rc4(k, data)

    def apply(self, obj, num: int, gen: int):
        if isinstance(obj, String):
            return String(self.decrypt(obj, num, gen))
        if isinstance(obj, list):
            return [self.apply(v, num, gen) for v in obj]
        if isinstance(obj, dict):
            return {k: self.apply(v, num, gen) for k, v in obj.items()}
        if isinstance(obj, Stream):
            if obj.dict.get("Type") == "XRef":
                return obj
            return Stream(self.apply(obj.dict, num, gen), self.decrypt(obj.raw, num, gen))
        return obj


# --------------------------------------------------------------------------
# document

# What an update begins with; a complete one ends with a marker of its own.
_UPDATE_RE = re.compile(rb"[\x00\t\n\x0c\r ]*(\d|xref|trailer|startxref)")


class MappedFile(mmap.mmap):
    """An open file that is read like bytes, so that its size doesn't matter."""

    def startswith(self, what: bytes, at: int = 0) -> bool:
        return self[at:at + len(what)] == what


class Document:
    """Random access to the objects of one PDF's newest revision.

    ``max_inflate`` refuses files with a cross-reference or object stream that
    expands to more bytes; without it, streams of any size are read.
    """

    def __init__(self, data: bytes, allow_encrypted: bool = False, max_inflate: int | None = None):
        self.max_inflate = max_inflate
        if not data:
            raise PdfError("empty file")
        self.buf = data if isinstance(data, MappedFile) else bytes(data)
        head = self.buf.find(b"%PDF-", 0, 1024)
        if head < 0:
            raise PdfError("no PDF header")
        end = self.buf.rfind(b"%%EOF")
        if end >= 0 and _UPDATE_RE.match(self.buf, end + 5):
            raise PdfError("cut off within an update")
        self.base = head
        self.xref: dict[int, tuple] = {}
        self.trailer: dict = {}
        self._cache: dict[int, object] = {}
        self._objstm: dict[int, tuple] = {}
        self._resolving: set[int] = set()
        self.crypt = None
        self._read_xref()
        enc = self.trailer.get("Encrypt")
        if enc is not None:
            if not allow_encrypted:
                raise PdfError("file is encrypted")
            enc_obj = self.resolve(enc)
            if not isinstance(enc_obj, dict):
                raise PdfError("bad encryption dictionary")
            self.crypt = _Decryptor(enc_obj, self.trailer)
            self.encrypt_ref = enc if isinstance(enc, Ref) else None
            self._cache.clear()
            self._objstm.clear()

    # -- cross-reference data ------------------------------------------------
    def _read_xref(self):
        try:
            self._read_xref_chain()
        except PdfError:
            if not self._recover():
                raise

    def _recover(self) -> bool:
        """Rebuild a broken cross-reference table with one scan for object
        headers (the last copy of each object wins).  Tried only when the
        file ends with an end-of-file marker, so cut-off files stay
        unreadable; objects packed in object streams cannot be recovered."""
        buf = self.buf
        if b"%%EOF" not in buf[-1024:]:
            return False
        xref: dict[int, tuple] = {}
        for m in _obj_scan_re.finditer(buf):
            xref[int(m.group(1))] = (1, m.start(), int(m.group(2)))
        trailer = None
        for m in re.finditer(rb"trailer[\x00\t\n\x0c\r ]*<<", buf):
            try:
                cand, _ = parse_object(buf, m.end() - 2)
            except PdfError:
                continue
            if isinstance(cand, dict) and isinstance(cand.get("Root"), Ref):
                trailer = cand
        if trailer is None:
            return False
        self.xref = xref
        self.trailer = trailer
        self._cache.clear()
        return True

    def _read_xref_chain(self):
        buf = self.buf
        sx = buf.rfind(b"startxref", max(0, len(buf) - 4096))
        if sx < 0:
            sx = buf.rfind(b"startxref")
        if sx < 0:
            raise PdfError("no startxref")
        m = _int_re.match(buf, _skip_ws(buf, sx + 9))
        if not m:
            raise PdfError("bad startxref")
        offset = int(m.group(0))
        seen = set()
        first = True
        while offset is not None:
            if offset in seen:
                raise PdfError("cyclic cross-reference chain")
            seen.add(offset)
            trailer = self._read_section(offset)
            if first:
                self.trailer = trailer
                first = False
            prev = trailer.get("Prev")
            offset = prev if isinstance(prev, int) else None
        if not isinstance(self.trailer.get("Root"), Ref):
            raise PdfError("no document catalog")

    def _locate(self, offset: int) -> int:
        """Offsets may be relative to the header when junk precedes it."""
        for cand in (offset, offset + self.base):
            if 0 <= cand < len(self.buf):
                p = _skip_ws(self.buf, cand)
                if self.buf.startswith(b"xref", p) or _obj_hdr_re.match(self.buf, p):
                    return p
        raise PdfError("cross-reference offset points nowhere")

    def _set(self, num, entry):
        if num not in self.xref:
            self.xref[num] = entry

    def _read_section(self, offset: int) -> dict:
        buf = self.buf
        pos = self._locate(offset)
        if buf.startswith(b"xref", pos):
            pos += 4
            while True:
                pos = _skip_ws(buf, pos)
                if buf.startswith(b"trailer", pos):
                    trailer, _ = parse_object(buf, pos + 7)
                    if not isinstance(trailer, dict):
                        raise PdfError("bad trailer")
                    break
                m = re.compile(rb"(\d+)[ \t]+(\d+)").match(buf, pos)
                if not m:
                    raise PdfError("bad cross-reference table")
                start, count = int(m.group(1)), int(m.group(2))
                pos = m.end()
                entry_re = re.compile(rb"[ \t\r\n]*(\d{1,10})[ \t]+(\d{1,5})[ \t]+([nf])")
                for i in range(count):
                    e = entry_re.match(buf, pos)
                    if not e:
                        raise PdfError("bad cross-reference entry")
                    pos = e.end()
                    if e.group(3) == b"n":
                        self._set(start + i, (1, int(e.group(1)), int(e.group(2))))
                    else:
                        self._set(start + i, (0,))
            stm = trailer.get("XRefStm")
            if isinstance(stm, int):
                hybrid = self._read_section(stm)
                del hybrid
            return trailer
        num, gen, obj = self._parse_indirect_at(pos)
        if not isinstance(obj, Stream) or obj.dict.get("Type") != "XRef":
            raise PdfError("offset does not hold a cross-reference stream")
        d = obj.dict
        data = _decode(obj, self)
        w = d.get("W")
        if not (isinstance(w, list) and len(w) == 3 and all(isinstance(x, int) and x >= 0 for x in w)):
            raise PdfError("bad cross-reference stream widths")
        size = d.get("Size")
        index = d.get("Index") or [0, size]
        if not all(isinstance(x, int) for x in index) or len(index) % 2:
            raise PdfError("bad cross-reference stream index")
        rec = sum(w)
        if rec == 0:
            raise PdfError("bad cross-reference stream widths")
        p = 0
        for s in range(0, len(index), 2):
            start, count = index[s], index[s + 1]
            for i in range(count):
                if p + rec > len(data):
                    raise PdfError("cross-reference stream too short")
                fields = []
                q = p
                for width in w:
                    fields.append(int.from_bytes(data[q:q + width], "big") if width else None)
                    q += width
                p += rec
                t = 1 if fields[0] is None else fields[0]
                if t == 0:
                    self._set(start + i, (0,))
                elif t == 1:
                    self._set(start + i, (1, fields[1], fields[2] or 0))
                elif t == 2:
                    self._set(start + i, (2, fields[1], fields[2] or 0))
        self._set(num, (1, offset, gen))
        return d

    # -- objects -------------------------------------------------------------
    def _parse_indirect_at(self, pos: int):
        buf = self.buf
        m = _obj_hdr_re.match(buf, pos)
        if not m:
            raise PdfError("object header missing")
        num, gen = int(m.group(1)), int(m.group(2))
        obj, p = parse_object(buf, m.end())
        p = _skip_ws(buf, p)
        if isinstance(obj, dict) and buf.startswith(b"stream", p):
            p += 6
            if buf.startswith(b"\r\n", p):
                p += 2
            elif buf[p:p + 1] in (b"\n", b"\r"):
                p += 1
            length = obj.get("Length")
            if isinstance(length, Ref):
                length = self.resolve(length)
            raw = None
            if isinstance(length, int) and 0 <= length and p + length <= len(buf):
                tail = _skip_ws(buf, p + length)
                if buf.startswith(b"endstream", tail):
                    raw = buf[p:p + length]
            if raw is None:
                end = buf.find(b"endstream", p)
                if end < 0:
                    raise PdfError("unterminated stream")
                raw = buf[p:end]
                if raw.endswith(b"\r\n"):
                    raw = raw[:-2]
                elif raw.endswith((b"\n", b"\r")):
                    raw = raw[:-1]
            obj = Stream(obj, raw)
        return num, gen, obj

    def get(self, num: int):
        if num in self._cache:
            return self._cache[num]
        entry = self.xref.get(num)
        if entry is None or entry[0] == 0:
            return None
        if num in self._resolving:
            raise PdfError("object refers to itself")
        self._resolving.add(num)
        try:
            if entry[0] == 1:
                pos = self._locate_obj(entry[1])
                n, g, obj = self._parse_indirect_at(pos)
                if n != num:
                    raise PdfError("cross-reference entry points at the wrong object")
                if self.crypt is not None and not (
                        self.encrypt_ref is not None and self.encrypt_ref.num == num):
                    obj = self.crypt.apply(obj, n, g)
            else:
                obj = self._from_objstm(entry[1], entry[2], num)
        finally:
            self._resolving.discard(num)
        self._cache[num] = obj
        return obj

    def _locate_obj(self, offset: int) -> int:
        """Where the object's header starts: at the recorded offset, past any
        white space there, or shifted by junk that precedes the header."""
        for cand in (offset, offset + self.base):
            if 0 <= cand < len(self.buf):
                cand = _skip_ws(self.buf, cand)
                if _obj_hdr_re.match(self.buf, cand):
                    return cand
        raise PdfError("cross-reference entry points nowhere")

    def _load_objstm(self, stm_num: int):
        if stm_num not in self._objstm:
            stm = self.get(stm_num)
            if not isinstance(stm, Stream) or stm.dict.get("Type") != "ObjStm":
                raise PdfError("object stream missing")
            data = _decode(stm, self)
            n = self.resolve(stm.dict.get("N"))
            first = self.resolve(stm.dict.get("First"))
            if not isinstance(n, int) or not isinstance(first, int):
                raise PdfError("bad object stream")
            nums = []
            p = 0
            for _ in range(n):
                a, p = parse_object(data, p)
                b, p = parse_object(data, p)
                if not isinstance(a, int) or not isinstance(b, int):
                    raise PdfError("bad object stream header")
                nums.append((a, b))
            self._objstm[stm_num] = (data, first, nums)
        return self._objstm[stm_num]

    def _objstm_offset(self, stm_num: int, index: int, num: int):
        data, first, nums = self._load_objstm(stm_num)
        if not 0 <= index < len(nums):
            raise PdfError("object stream index out of range")
        onum, off = nums[index]
        if onum != num:
            # the index disagrees with the header; fall back to a search by number
            for onum2, off2 in nums:
                if onum2 == num:
                    off = off2
                    break
            else:
                raise PdfError("object not in its object stream")
        return data, first + off

    def _from_objstm(self, stm_num: int, index: int, num: int):
        data, pos = self._objstm_offset(stm_num, index, num)
        obj, _ = parse_object(data, pos)
        return obj

    def is_plain_leaf(self, num: int) -> bool:
        """True when object ``num`` is a dictionary whose first key is
        ``/Type /Page``: a page leaf, known without parsing the rest."""
        if num in self._cache:
            obj = self._cache[num]
            return isinstance(obj, dict) and obj.get("Type") == "Page"
        entry = self.xref.get(num)
        if entry is None or entry[0] == 0:
            return False
        if entry[0] == 1:
            pos = self._locate_obj(entry[1])
            m = _obj_hdr_re.match(self.buf, pos)
            return int(m.group(1)) == num and _LEAF_RE.match(self.buf, m.end()) is not None
        data, pos = self._objstm_offset(entry[1], entry[2], num)
        return _LEAF_RE.match(data, pos) is not None

    def resolve(self, obj):
        passed = set()
        while isinstance(obj, Ref):
            if obj.num in passed:
                raise PdfError("cyclic reference")
            passed.add(obj.num)
            obj = self.get(obj.num)
        return obj

    # -- page tree -----------------------------------------------------------
    def catalog(self) -> dict:
        cat = self.resolve(self.trailer.get("Root"))
        if not isinstance(cat, dict):
            raise PdfError("document catalog missing")
        return cat

    def walk_pages(self, dicts_for: int | None = None):
        """Walk the page tree of the newest revision.

        Returns (leaves, nodes): leaves in order as (object number or None,
        dict, inherited attributes), and the object numbers of every tree
        node reached.  Only the first ``dicts_for`` leaves (all when None)
        are parsed; later leaves that are plainly pages are counted without
        parsing and come back as (number, None, None).
        """
        root_ref = self.catalog().get("Pages")
        root = self.resolve(root_ref)
        if not isinstance(root, dict):
            raise PdfError("page tree missing")
        out = []
        on_path: set[int] = set()
        seen: set[int] = set()

        def visit(key):
            if key is not None:
                if key in on_path:
                    raise PdfError("cyclic page tree")
                if key in seen:
                    raise PdfError("page tree node reached twice")
                seen.add(key)

        below: list[tuple] = []  # nodes from the root down: number, kids still to come, attributes

        def enter(ref, node, inherited):
            key = ref.num if isinstance(ref, Ref) else None
            visit(key)
            kids = self.resolve(node.get("Kids"))
            typ = node.get("Type")
            if typ == "Pages" or (typ != "Page" and isinstance(kids, list)):
                if not isinstance(kids, list):
                    raise PdfError("page tree node without kids")
                inh = dict(inherited)
                for k in ("Resources", "MediaBox", "CropBox", "Rotate"):
                    if k in node:
                        inh[k] = node[k]
                if key is not None:
                    on_path.add(key)
                below.append((key, iter(kids), inh))
            else:
                out.append((key, node, inherited))

        enter(root_ref, root, {})
        while below:
            key, kids, inh = below[-1]
            for kid in kids:
                if (dicts_for is not None and len(out) >= dicts_for
                        and isinstance(kid, Ref) and self.is_plain_leaf(kid.num)):
                    visit(kid.num)
                    out.append((kid.num, None, None))
                    continue
                child = self.resolve(kid)
                if child is None:
                    continue
                if not isinstance(child, dict):
                    raise PdfError("page tree node is not a dictionary")
                enter(kid, child, inh)
                if below[-1][1] is not kids:
                    break  # its kids come first
            else:
                below.pop()
                on_path.discard(key)
        return out, seen

    def pages(self):
        """Leaf pages in order as (object number or None, dict, inherited attrs)."""
        return self.walk_pages()[0]


def count_pages(data: bytes, allow_encrypted: bool = False, max_inflate: int | None = None) -> int:
    """Number of leaf pages in the newest revision's page tree."""
    return len(Document(data, allow_encrypted, max_inflate).walk_pages(dicts_for=0)[0])


# --------------------------------------------------------------------------
# writing

_SPACE, _LIST_END, _DICT_END = bytearray(b" "), bytearray(b"]"), bytearray(b">>")
_irregular_re = re.compile(rb"[^!-~]|[()<>\[\]{}/%#]")


def _write_name(name: str) -> bytes:
    return b"/" + _irregular_re.sub(lambda m: b"#%02X" % m[0][0], name.encode("latin-1", "replace"))


def _serialize(obj, out: bytearray, remap):
    pending = [obj]  # last first; a bytearray is text to write as it is
    while pending:
        obj = pending.pop()
        kind = type(obj)
        if kind is bytearray:
            out += obj
        elif kind is Ref:
            new = remap(obj)
            out += b"null" if new is None else b"%d 0 R" % new
        elif kind is Name:
            out += _write_name(obj)
        elif kind is int:
            out += b"%d" % obj
        elif kind is Real:
            out += obj.raw
        elif kind is list:
            out += b"["
            pending.append(_LIST_END)
            for value in reversed(obj):
                pending += (value, _SPACE)
            if obj:
                pending.pop()
        elif kind is dict:
            out += b"<<"
            pending.append(_DICT_END)
            for k, v in reversed(obj.items()):
                pending += (_SPACE, v, bytearray(_write_name(k) + b" "))
        elif obj is None or kind is _Keyword:
            out += b"null"
        elif kind is bool:
            out += b"true" if obj else b"false"
        elif isinstance(obj, bytes):
            out += b"<" + obj.hex().encode("ascii") + b">"
        else:
            raise PdfError(f"cannot write object of type {kind.__name__}")


def trim(data: bytes, max_pages: int, allow_encrypted: bool = False,
         max_inflate: int | None = None) -> tuple[int, bytes, int]:
    """Copy the first ``max_pages`` pages into a new PDF.

    Returns (pages in the original, bytes of the copy, pages in the copy).
    """
    if max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    doc = Document(data, allow_encrypted, max_inflate)
    all_pages, tree_nodes = doc.walk_pages(dicts_for=max_pages)
    total = len(all_pages)
    keep = all_pages[:max_pages]

    # New numbering: 1 catalog, 2 page-tree root, then kept pages, then the
    # objects they reach, in first-reached order.
    new_num: dict[int, int] = {}
    next_num = 3 + len(keep)
    page_dicts = []
    for i, (num, node, inherited) in enumerate(keep):
        if num is not None:
            new_num[num] = 3 + i
        d = {k: v for k, v in node.items() if k != "Parent"}
        for k, v in inherited.items():
            d.setdefault(k, v)
        d["Type"] = Name("Page")
        page_dicts.append(d)

    queue: list[int] = []
    order: list[int] = []

    def remap(ref: Ref):
        nonlocal next_num
        n = ref.num
        if n in new_num:
            return new_num[n]
        if n in tree_nodes:
            return None  # a dropped page or a page-tree node
        entry = doc.xref.get(n)
        if entry is None or entry[0] == 0:
            return None
        new_num[n] = next_num
        next_num += 1
        queue.append(n)
        order.append(n)
        return new_num[n]

    bodies: dict[int, bytes] = {}
    out_pages = []
    for d in page_dicts:
        b = bytearray()
        _serialize(d, b, remap)
        out_pages.append(bytes(b))
    while queue:
        n = queue.pop(0)
        obj = doc.get(n)
        b = bytearray()
        if isinstance(obj, Stream):
            sd = {k: v for k, v in obj.dict.items() if k not in ("Length",)}
            raw = obj.raw
            sd["Length"] = len(raw)
            _serialize(sd, b, remap)
            b += b"\nstream\n" + raw + b"\nendstream"
        else:
            _serialize(obj, b, remap)
        bodies[new_num[n]] = bytes(b)

    objects: dict[int, bytes] = {}
    objects[1] = b"<</Type /Catalog /Pages 2 0 R>>"
    kids = b" ".join(b"%d 0 R" % (3 + i) for i in range(len(keep)))
    objects[2] = b"<</Type /Pages /Kids [" + kids + b"] /Count %d>>" % len(keep)
    for i, body in enumerate(out_pages):
        # every kept page points back at the new root
        objects[3 + i] = body[:-2] + b"/Parent 2 0 R>>"
    objects.update(bodies)

    out = bytearray(b"%PDF-1.7\n%\xe2\xe3\xcf\xd3\n")
    offsets = {}
    for n in range(1, next_num):
        offsets[n] = len(out)
        out += b"%d 0 obj\n" % n + objects[n] + b"\nendobj\n"
    xref_at = len(out)
    out += b"xref\n0 %d\n0000000000 65535 f \n" % next_num
    for n in range(1, next_num):
        out += b"%010d 00000 n \n" % offsets[n]
    out += b"trailer\n<</Size %d /Root 1 0 R>>\nstartxref\n%d\n%%%%EOF\n" % (next_num, xref_at)
    return total, bytes(out), len(keep)
