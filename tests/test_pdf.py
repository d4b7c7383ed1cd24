"""The PDF routine on hand-written files: counts, trims and bad input."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quire.operators import _pdf
from tests import pdfs


@pytest.mark.parametrize("n", [1, 2, 9, 10, 11, 250])
def test_flat_counts(n):
    assert _pdf.count_pages(pdfs.flat(n)) == n


@pytest.mark.parametrize("n", [1, 4, 7, 30])
def test_nested_counts(n):
    assert _pdf.count_pages(pdfs.nested(n)) == n


@pytest.mark.parametrize("n", [1, 3, 12])
def test_object_streams(n):
    assert _pdf.count_pages(pdfs.object_streams(n)) == n


def test_deep_trees_and_objects():
    data = pdfs.deep(3000)
    assert _pdf.count_pages(data) == 1
    total, copy, kept = _pdf.trim(data, 1)
    assert (total, kept, _pdf.count_pages(copy)) == (1, 1, 1)


def test_large_object_streams():
    data = pdfs.object_streams(3, padding=65 << 20)
    assert _pdf.count_pages(data) == 3
    assert _pdf.trim(data, 2)[::2] == (3, 2)
    with pytest.raises(_pdf.PdfError, match="limit"):
        _pdf.count_pages(data, max_inflate=64 << 20)


def test_incremental_updates_follow_newest_revision():
    assert _pdf.count_pages(pdfs.incremental(5, +1)) == 6
    assert _pdf.count_pages(pdfs.incremental(5, -1)) == 4


def test_page_text_does_not_count():
    data = pdfs.with_tricky_text(3)
    assert data.count(b"/Type /Page") > 3
    assert _pdf.count_pages(data) == 3


@pytest.mark.parametrize("data", [
    b"", b"%PDF-1.4\n", b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n1 0 obj\n<< /Type /Catalog",
    b"<!DOCTYPE html><html></html>", b"plain text, made up for the test\n" * 20,
    bytes(random.Random(7).getrandbits(8) for _ in range(3000)),
])
def test_unreadable(data):
    with pytest.raises(_pdf.PdfError):
        _pdf.count_pages(data)


def test_cyclic_tree_is_unreadable():
    with pytest.raises(_pdf.PdfError, match="cyclic"):
        _pdf.count_pages(pdfs.cyclic())


def test_encrypted_refused_unless_empty_password_allowed():
    data = pdfs.encrypted(4)
    with pytest.raises(_pdf.PdfError, match="encrypted"):
        _pdf.count_pages(data)
    assert _pdf.count_pages(data, allow_encrypted=True) == 4
    total, copy, k = _pdf.trim(data, 2, allow_encrypted=True)
    assert (total, k) == (4, 2)
    assert pdfs.page_labels(copy) == ["page-1", "page-2"]


@pytest.mark.parametrize("build", [pdfs.flat, pdfs.nested, pdfs.object_streams])
@pytest.mark.parametrize("n,limit", [(1, 10), (9, 10), (10, 10), (11, 10), (25, 3)])
def test_trim_keeps_first_pages_in_order(build, n, limit):
    total, copy, k = _pdf.trim(build(n), limit)
    assert total == n and k == min(n, limit)
    assert _pdf.count_pages(copy) == k
    assert pdfs.page_labels(copy) == [f"page-{i + 1}" for i in range(k)]


def test_trim_pushes_inherited_attributes_down():
    total, copy, k = _pdf.trim(pdfs.nested(7), 4)
    doc = _pdf.Document(copy)
    pages = doc.pages()
    assert len(pages) == 4
    for _, node, inherited in pages:
        assert inherited == {}
        assert doc.resolve(node["MediaBox"]) == [0, 0, 111, 222]
        assert node["Rotate"] == 90
        assert "Font" in doc.resolve(node["Resources"])


def test_copy_holds_no_content_of_dropped_pages():
    total, copy, k = _pdf.trim(pdfs.linked(25, 20), 10)
    assert b"page-20" not in copy
    assert pdfs.page_labels(copy) == [f"page-{i + 1}" for i in range(10)]
    # a link to a kept page survives, re-pointed at the copy's page
    total, copy, k = _pdf.trim(pdfs.linked(25, 3), 10)
    assert b"/Dest [5 0 R /Fit]" in copy


def test_trim_after_incremental_delete():
    total, copy, k = _pdf.trim(pdfs.incremental(12, -1), 20)
    assert (total, k) == (11, 11)
    assert b"page-12" not in copy


def test_trim_is_deterministic():
    data = pdfs.nested(13)
    assert _pdf.trim(data, 5)[1] == _pdf.trim(data, 5)[1]


def test_trim_rejects_nonpositive_limit():
    with pytest.raises(ValueError):
        _pdf.trim(pdfs.flat(3), 0)


@settings(max_examples=150, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.integers(1, 40), st.integers(1, 15), st.data())
def test_corrupted_bytes_never_escape_as_other_errors(n, limit, data):
    """Damaged files either still parse or raise PdfError; and whenever a
    copy is made, pages(trim(x, N)) = min(N, pages(x))."""
    raw = bytearray(pdfs.nested(n) if n % 2 else pdfs.flat(n))
    for _ in range(data.draw(st.integers(0, 6))):
        pos = data.draw(st.integers(0, len(raw) - 1))
        raw[pos] = data.draw(st.integers(0, 255))
    if data.draw(st.booleans()):
        raw = raw[: data.draw(st.integers(0, len(raw)))]
    try:
        pages = _pdf.count_pages(bytes(raw))
    except _pdf.PdfError:
        return
    try:
        total, copy, k = _pdf.trim(bytes(raw), limit)
    except _pdf.PdfError:
        return  # an object the kept pages need is damaged
    assert total == pages
    assert _pdf.count_pages(copy) == k == min(limit, pages)


def test_aes_block_and_cbc_vectors():
    # FIPS-197 appendix C.1 and SP 800-38A F.2.2 (first block)
    keys = _pdf._aes_round_keys(bytes.fromhex("000102030405060708090a0b0c0d0e0f"))
    block = _pdf._aes_decrypt_block(bytes.fromhex("69c4e0d86a7b0430d8cdb78070b4c55a"), keys)
    assert bytes(block).hex() == "00112233445566778899aabbccddeeff"
    keys = _pdf._aes_round_keys(bytes.fromhex("2b7e151628aed2a6abf7158809cf4f3c"))
    iv = bytes.fromhex("000102030405060708090a0b0c0d0e0f")
    out = _pdf._aes_decrypt_block(bytes.fromhex("7649abac8119b246cee98e9b12e9197d"), keys)
    assert bytes(a ^ b for a, b in zip(out, iv)).hex() == "6bc1bee22e409f96e93d7e117393172a"


def test_aes_encrypted_file_opens_with_empty_password():
    data = pdfs.encrypted_aes(5)
    with pytest.raises(_pdf.PdfError, match="encrypted"):
        _pdf.count_pages(data)
    assert _pdf.count_pages(data, allow_encrypted=True) == 5
    total, copy, k = _pdf.trim(data, 3, allow_encrypted=True)
    assert (total, k) == (5, 3)
    assert pdfs.page_labels(copy) == ["page-1", "page-2", "page-3"]


def test_broken_offsets_are_recovered_but_cut_off_files_are_not():
    data = pdfs.flat(4)
    at = data.rfind(b"startxref")
    wrong = data[:at] + b"startxref\n7\n%%EOF\n"
    assert _pdf.count_pages(wrong) == 4
    shifted = b"%PDF-1.4\n%junk line that moves every object\n" + data[9:]
    assert _pdf.count_pages(shifted) == 4
    with pytest.raises(_pdf.PdfError):
        _pdf.count_pages(data[: len(data) * 2 // 3])


def test_update_cut_off_at_any_point_is_unreadable():
    data = pdfs.incremental(5, +1)
    first = data.index(b"%%EOF") + 5
    whole = data.rstrip()
    assert _pdf.count_pages(whole) == _pdf.count_pages(data)
    for at in range(first, len(whole)):
        if data[first:at].strip():
            with pytest.raises(_pdf.PdfError):
                _pdf.count_pages(data[:at])
