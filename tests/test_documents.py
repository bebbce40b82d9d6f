"""Document text extraction from binary files, with a fallback extractor and failing files."""

import tempfile
from pathlib import Path

from signalbook.sources import documents as D


def _files(spark, docs):
    root = Path(tempfile.mkdtemp(prefix="run-docs-"))
    for name, data in docs.items():
        (root / name).write_bytes(data)
    return D.read_binary_files(spark, str(root))


def test_form_feed_pages():
    assert D.form_feed_pages(b"a\fb\f") == ["a", "b"]
    assert D.form_feed_pages(b"a\f\fc") == ["a", "", "c"]
    assert D.form_feed_pages(b"") == [""]


def test_extract_pages_with_fallback_and_errors(spark):
    # Made-up documents for the test: one long enough, one too short (a scan), one unreadable.
    long_text = ("Income\nDues 1.00 2.00 3.00 4.00\n" * 10).encode()
    files = _files(spark, {"long.txt": long_text + b"\f\fpage three\f", "scan.txt": b"two\nlines\f",
                           "broken.txt": b"\xff\xfe"})

    def ocr(data: bytes) -> list[str]:
        return ["recognised text"]

    def strict(data: bytes) -> list[str]:
        return data.decode("utf-8").split("\f")

    rows = D.extract_pages(files, strict, fallback=ocr).collect()
    by = {}
    for r in rows:
        by.setdefault(Path(r["path"]).name, []).append((r["page_no"], r["text"], r["used_ocr"], r["error"]))
    assert sorted(by["long.txt"]) == [(1, long_text.decode(), False, None), (2, "", False, None),
                                      (3, "page three", False, None), (4, "", False, None)]
    assert by["scan.txt"] == [(1, "recognised text", True, None)]
    [(page, text, used, error)] = by["broken.txt"]
    assert page is None and text is None and not used and error.startswith("UnicodeDecodeError")
