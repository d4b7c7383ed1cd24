"""Hand-written PDF byte fixtures for the tests (all content is made up).

Each builder writes the file format directly, independently of the library,
so that reader and writer cannot share a misreading.
"""

from __future__ import annotations

import hashlib
import zlib


def _content(label: str) -> bytes:
    return b"BT /F1 12 Tf 72 700 Td (" + label.encode() + b") Tj ET"


class Doc:
    """Objects by number, serialised with a classic cross-reference table."""

    def __init__(self):
        self.objs: dict[int, bytes] = {}

    def put(self, num: int, body: bytes) -> None:
        self.objs[num] = body

    def stream(self, num: int, data: bytes, extra: bytes = b"") -> None:
        self.objs[num] = b"<< " + extra + b" /Length %d >>\nstream\n" % len(data) + data + b"\nendstream"

    def bytes(self, root: int = 1, trailer_extra: bytes = b"") -> bytes:
        out = bytearray(b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n")
        offsets = {}
        for num in sorted(self.objs):
            offsets[num] = len(out)
            out += b"%d 0 obj\n" % num + self.objs[num] + b"\nendobj\n"
        size = max(self.objs) + 1
        at = len(out)
        out += b"xref\n0 %d\n0000000000 65535 f \n" % size
        for n in range(1, size):
            if n in offsets:
                out += b"%010d 00000 n \n" % offsets[n]
            else:
                out += b"0000000000 00001 f \n"
        out += b"trailer\n<< /Size %d /Root %d 0 R " % (size, root) + trailer_extra + b">>\n"
        out += b"startxref\n%d\n%%%%EOF\n" % at
        return bytes(out)


def flat(n: int, labels=None) -> bytes:
    """n pages in one /Pages node; page i shows 'page-<i+1>'."""
    d = Doc()
    kids = b" ".join(b"%d 0 R" % (10 + 2 * i) for i in range(n))
    d.put(1, b"<< /Type /Catalog /Pages 2 0 R >>")
    d.put(2, b"<< /Type /Pages /Kids [" + kids + b"] /Count %d /MediaBox [0 0 200 300] >>" % n)
    d.put(3, b"<< /Type /Font /Subtype /Type1 /BaseFont /Courier >>")
    for i in range(n):
        label = labels[i] if labels else f"page-{i + 1}"
        d.put(10 + 2 * i, b"<< /Type /Page /Parent 2 0 R /Resources << /Font << /F1 3 0 R >> >>"
              b" /Contents %d 0 R >>" % (11 + 2 * i))
        d.stream(11 + 2 * i, _content(label))
    return d.bytes()


def nested(n: int) -> bytes:
    """Pages in groups of three under intermediate nodes that carry the
    inherited MediaBox, Rotate and Resources."""
    d = Doc()
    groups = [list(range(i, min(i + 3, n))) for i in range(0, n, 3)]
    d.put(1, b"<< /Type /Catalog /Pages 2 0 R >>")
    d.put(2, b"<< /Type /Pages /Kids [" + b" ".join(b"%d 0 R" % (100 + g) for g in range(len(groups)))
          + b"] /Count %d /Rotate 90 /Resources << /Font << /F1 3 0 R >> >> >>" % n)
    d.put(3, b"<< /Type /Font /Subtype /Type1 /BaseFont /Courier >>")
    for g, members in enumerate(groups):
        d.put(100 + g, b"<< /Type /Pages /Parent 2 0 R /MediaBox [0 0 111 222] /Kids ["
              + b" ".join(b"%d 0 R" % (200 + 2 * i) for i in members) + b"] /Count %d >>" % len(members))
        for i in members:
            d.put(200 + 2 * i, b"<< /Type /Page /Parent %d 0 R /Contents %d 0 R >>" % (100 + g, 201 + 2 * i))
            d.stream(201 + 2 * i, _content(f"page-{i + 1}"))
    return d.bytes()


def with_tricky_text(n: int) -> bytes:
    """Page contents that literally say '/Type /Page' and 'endstream'."""
    return flat(n, [f"/Type /Page endstream endobj {i}" for i in range(n)])


def linked(n: int, link_to: int) -> bytes:
    """Page 1 carries a link annotation whose destination is page ``link_to``."""
    d = Doc()
    kids = b" ".join(b"%d 0 R" % (10 + 2 * i) for i in range(n))
    d.put(1, b"<< /Type /Catalog /Pages 2 0 R >>")
    d.put(2, b"<< /Type /Pages /Kids [" + kids + b"] /Count %d /MediaBox [0 0 200 300] >>" % n)
    for i in range(n):
        annots = b" /Annots [5 0 R]" if i == 0 else b""
        d.put(10 + 2 * i, b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R%s >>" % (11 + 2 * i, annots))
        d.stream(11 + 2 * i, _content(f"page-{i + 1}"))
    d.put(5, b"<< /Type /Annot /Subtype /Link /Rect [0 0 10 10] /Dest [%d 0 R /Fit] >>"
          % (10 + 2 * (link_to - 1)))
    return d.bytes()


def cyclic() -> bytes:
    d = Doc()
    d.put(1, b"<< /Type /Catalog /Pages 2 0 R >>")
    d.put(2, b"<< /Type /Pages /Kids [4 0 R 3 0 R] /Count 2 >>")
    d.put(3, b"<< /Type /Pages /Parent 2 0 R /Kids [2 0 R] /Count 1 >>")
    d.put(4, b"<< /Type /Page /Parent 2 0 R >>")
    return d.bytes()


def incremental(n: int, delta: int) -> bytes:
    """``flat(n)`` followed by an update whose page tree adds (delta=+1) or
    drops (delta=-1) the last page."""
    base = flat(n)
    prev = int(base.rsplit(b"startxref", 1)[1].split()[0])
    m = n + delta
    kids = b" ".join(b"%d 0 R" % (10 + 2 * i) for i in range(m))
    out = bytearray(base)
    objs = {}
    objs[2] = b"<< /Type /Pages /Kids [" + kids + b"] /Count %d /MediaBox [0 0 200 300] >>" % m
    if delta > 0:
        objs[10 + 2 * n] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (11 + 2 * n)
        data = _content(f"page-{n + 1}")
        objs[11 + 2 * n] = b"<< /Length %d >>\nstream\n" % len(data) + data + b"\nendstream"
    offsets = {}
    for num in sorted(objs):
        offsets[num] = len(out)
        out += b"%d 0 obj\n" % num + objs[num] + b"\nendobj\n"
    at = len(out)
    out += b"xref\n"
    for num in sorted(objs):
        out += b"%d 1\n%010d 00000 n \n" % (num, offsets[num])
    size = max(12 + 2 * n, max(objs) + 1)
    out += b"trailer\n<< /Size %d /Root 1 0 R /Prev %d >>\nstartxref\n%d\n%%%%EOF\n" % (size, prev, at)
    return bytes(out)


def deep(levels: int) -> bytes:
    """One page below so many nested nodes, with as deeply nested arrays in it."""
    d = Doc()
    d.put(1, b"<< /Type /Catalog /Pages 2 0 R >>")
    for i in range(levels):
        d.put(2 + i, b"<< /Type /Pages /Count 1 /Kids [%d 0 R] >>" % (3 + i))
    d.put(2 + levels, b"<< /Type /Page /MediaBox [0 0 5 5] /Made " + b"[" * levels + b"]" * levels + b" >>")
    return d.bytes()


def object_streams(n: int, padding: int = 0) -> bytes:
    """Catalog, page tree and pages inside a compressed object stream, with a
    cross-reference stream (no classic table); ``padding`` spaces end the former."""
    out = bytearray(b"%PDF-1.5\n%\xe2\xe3\xcf\xd3\n")
    offsets = {}
    contents = {}
    for i in range(n):
        num = 100 + i
        data = zlib.compress(_content(f"page-{i + 1}"))
        offsets[num] = len(out)
        out += (b"%d 0 obj\n<< /Length %d /Filter /FlateDecode >>\nstream\n" % (num, len(data))
                + data + b"\nendstream\nendobj\n")
        contents[i] = num
    inner = [(1, b"<< /Type /Catalog /Pages 2 0 R >>"),
             (2, b"<< /Type /Pages /Kids [" + b" ".join(b"%d 0 R" % (10 + i) for i in range(n))
              + b"] /Count %d >>" % n)]
    inner += [(10 + i, b"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 5 5] /Contents %d 0 R >>"
               % contents[i]) for i in range(n)]
    body, head = b"", []
    for num, obj in inner:
        head.append(b"%d %d" % (num, len(body)))
        body += obj + b" "
    head_b = b" ".join(head) + b" "
    stm = zlib.compress(head_b + body + b" " * padding)
    offsets[50] = len(out)
    out += (b"50 0 obj\n<< /Type /ObjStm /N %d /First %d /Length %d /Filter /FlateDecode >>\nstream\n"
            % (len(inner), len(head_b), len(stm)) + stm + b"\nendstream\nendobj\n")
    size = 100 + n + 1
    rows = bytearray()
    where = {num: k for k, (num, _) in enumerate(inner)}
    xref_at = len(out)
    offsets[100 + n] = xref_at
    for num in range(size):
        if num in where:
            rows += bytes([2]) + (50).to_bytes(3, "big") + bytes([where[num]])
        elif num in offsets:
            rows += bytes([1]) + offsets[num].to_bytes(3, "big") + bytes([0])
        else:
            rows += bytes([0, 0, 0, 0, 0])
    data = zlib.compress(bytes(rows))
    out += (b"%d 0 obj\n<< /Type /XRef /Size %d /W [1 3 1] /Root 1 0 R /Length %d "
            b"/Filter /FlateDecode >>\nstream\n" % (100 + n, size, len(data))
            + data + b"\nendstream\nendobj\n")
    out += b"startxref\n%d\n%%%%EOF\n" % xref_at
    return bytes(out)


# -- RC4 encryption with an empty user password (standard handler, R3) -----

_PAD = bytes.fromhex("28bf4e5e4e758a4164004e56fffa01082e2e00b6d0683e802f0ca9fe6453697a")


def _rc4(key, data):
    s = list(range(256))
    j = 0
    for i in range(256):
        j = (j + s[i] + key[i % len(key)]) % 256
        s[i], s[j] = s[j], s[i]
    i = j = 0
    out = bytearray()
    for b in data:
        i = (i + 1) % 256
        j = (j + s[i]) % 256
        s[i], s[j] = s[j], s[i]
        out.append(b ^ s[(s[i] + s[j]) % 256])
    return bytes(out)


def encrypted(n: int, owner: bytes = b"made-up-owner") -> bytes:
    """``flat(n)`` encrypted with RC4-128, empty user password."""
    file_id = hashlib.md5(b"made-up file id").digest()
    p = -4
    okey = hashlib.md5((owner + _PAD)[:32]).digest()
    for _ in range(50):
        okey = hashlib.md5(okey).digest()
    o = _rc4(okey, _PAD)
    for i in range(1, 20):
        o = _rc4(bytes(b ^ i for b in okey), o)
    key = hashlib.md5(_PAD + o + (p & 0xFFFFFFFF).to_bytes(4, "little") + file_id).digest()
    for _ in range(50):
        key = hashlib.md5(key[:16]).digest()
    key = key[:16]
    u = _rc4(key, hashlib.md5(_PAD + file_id).digest())
    for i in range(1, 20):
        u = _rc4(bytes(b ^ i for b in key), u)
    u = u + bytes(16)
    d = Doc()
    kids = b" ".join(b"%d 0 R" % (10 + 2 * i) for i in range(n))
    d.put(1, b"<< /Type /Catalog /Pages 2 0 R >>")
    d.put(2, b"<< /Type /Pages /Kids [" + kids + b"] /Count %d >>" % n)
    for i in range(n):
        d.put(10 + 2 * i, b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (11 + 2 * i))
        obj_key = hashlib.md5(key + (11 + 2 * i).to_bytes(3, "little") + b"\x00\x00").digest()[:16]
        d.stream(11 + 2 * i, _rc4(obj_key, _content(f"page-{i + 1}")))
    d.put(7, b"<< /Filter /Standard /V 2 /R 3 /Length 128 /P %d /O <%s> /U <%s> >>"
          % (p, o.hex().encode(), u.hex().encode()))
    return d.bytes(trailer_extra=b"/Encrypt 7 0 R /ID [<%s> <%s>] "
                   % (file_id.hex().encode(), file_id.hex().encode()))


def page_labels(data: bytes) -> list[str]:
    """Labels shown by each content stream in a file (decompressing Flate)."""
    import re
    labels = []
    for m in re.finditer(rb"/Length (\d+)(?: /Filter /FlateDecode)? ?>>\nstream\n", data):
        raw = data[m.end():m.end() + int(m.group(1))]
        try:
            raw = zlib.decompress(raw)
        except zlib.error:
            pass
        for t in re.findall(rb"\((page-\d+)\) Tj", raw):
            labels.append(t.decode())
    return labels


def _aes_encrypt_cbc(key: bytes, iv: bytes, data: bytes) -> bytes:
    """AES-128-CBC with PKCS#5 padding (forward cipher, FIPS-197)."""
    from quire.operators._pdf import _aes_round_keys, _aes_tables, _xtime
    sbox = _aes_tables()["sbox"]
    keys = _aes_round_keys(key)

    def block(b):
        s = [x ^ k for x, k in zip(b, keys[0])]
        for rnd in range(1, 11):
            s = [sbox[s[r + 4 * ((c + r) % 4)]] for c in range(4) for r in range(4)]
            if rnd < 10:
                out = []
                for c in range(0, 16, 4):
                    a = s[c:c + 4]
                    t = a[0] ^ a[1] ^ a[2] ^ a[3]
                    out += [a[i] ^ t ^ _xtime(a[i] ^ a[(i + 1) % 4]) for i in range(4)]
                s = out
            s = [x ^ k for x, k in zip(s, keys[rnd])]
        return bytes(s)

    pad = 16 - len(data) % 16
    data = data + bytes([pad]) * pad
    out, prev = bytearray(iv), iv
    for i in range(0, len(data), 16):
        prev = block(bytes(a ^ b for a, b in zip(data[i:i + 16], prev)))
        out += prev
    return bytes(out)


def encrypted_aes(n: int, owner: bytes = b"made-up-owner") -> bytes:
    """``flat(n)``-like file encrypted with AES-128 (V4, R4), empty user password."""
    file_id = hashlib.md5(b"made-up aes file id").digest()
    p = -4
    okey = hashlib.md5((owner + _PAD)[:32]).digest()
    for _ in range(50):
        okey = hashlib.md5(okey).digest()
    o = _rc4(okey, _PAD)
    for i in range(1, 20):
        o = _rc4(bytes(b ^ i for b in okey), o)
    key = hashlib.md5(_PAD + o + (p & 0xFFFFFFFF).to_bytes(4, "little") + file_id).digest()
    for _ in range(50):
        key = hashlib.md5(key[:16]).digest()
    key = key[:16]
    u = _rc4(key, hashlib.md5(_PAD + file_id).digest())
    for i in range(1, 20):
        u = _rc4(bytes(b ^ i for b in key), u)
    u = u + bytes(16)
    d = Doc()
    kids = b" ".join(b"%d 0 R" % (10 + 2 * i) for i in range(n))
    d.put(1, b"<< /Type /Catalog /Pages 2 0 R >>")
    d.put(2, b"<< /Type /Pages /Kids [" + kids + b"] /Count %d >>" % n)
    for i in range(n):
        num = 11 + 2 * i
        d.put(10 + 2 * i, b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % num)
        obj_key = hashlib.md5(key + num.to_bytes(3, "little") + b"\x00\x00sAlT").digest()[:16]
        iv = hashlib.md5(b"made-up iv %d" % num).digest()
        d.stream(num, _aes_encrypt_cbc(obj_key, iv, _content(f"page-{i + 1}")))
    d.put(7, b"<< /Filter /Standard /V 4 /R 4 /Length 128 /P %d /O <%s> /U <%s> "
          b"/CF << /StdCF << /CFM /AESV2 /Length 16 /AuthEvent /DocOpen >> >> "
          b"/StmF /StdCF /StrF /StdCF >>" % (p, o.hex().encode(), u.hex().encode()))
    return d.bytes(trailer_extra=b"/Encrypt 7 0 R /ID [<%s> <%s>] "
                   % (file_id.hex().encode(), file_id.hex().encode()))
