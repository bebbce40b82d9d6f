"""Document text, page by page, from binary files such as yearly budget documents.

Spark lists and reads the files (the ``binaryFile`` source, one row per file, split across tasks),
and a pandas function on the executors calls an extractor on each file's bytes. An extractor
returns the text of each page. When the joined text of the non-blank pages is not longer than
``min_chars``, an optional fallback extractor (such as OCR) runs instead and its pages are flagged
``used_ocr``. A file that fails to extract gives one row with the error and no text, so one bad
file never stops the job.

The output has the shape of ``budget_pages`` (path, page_no, text) plus ``used_ocr`` and
``error``, so the ledger jobs take it as it is.

Extractors:

- :func:`form_feed_pages`: plain text with pages separated by form feeds, as text converters
  such as pdftotext write it.
- :func:`pdf_pages`: PDF files, with whichever PDF text library is installed (none is required).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from signalbook.session import ship_with_tasks

Extractor = Callable[[bytes], list[str]]

PAGE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("used_ocr", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def form_feed_pages(content: bytes) -> list[str]:
    """Pages of UTF-8 text separated by form feeds (a final form feed ends the last page)."""
    text = content.decode("utf-8", errors="replace")
    pages = text.split("\f")
    if len(pages) > 1 and pages[-1] == "":
        pages = pages[:-1]
    return pages


def pdf_pages(content: bytes) -> list[str]:
    """Text of each PDF page with an installed PDF library (pypdf, else pdfplumber)."""
    import io

    try:
        from pypdf import PdfReader
    except ImportError:
        PdfReader = None
    if PdfReader is not None:
        return [p.extract_text() or "" for p in PdfReader(io.BytesIO(content)).pages]
    try:
        import pdfplumber
    except ImportError as exc:
        raise ImportError("no PDF text library installed (pypdf or pdfplumber)") from exc
    with pdfplumber.open(io.BytesIO(content)) as pdf:
        return [p.extract_text() or "" for p in pdf.pages]


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """(path, content) of every file under ``path``, recursively, optionally filtered by a glob."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "content")


def joined_text(pages: list[str]) -> str:
    """Non-blank pages joined by newlines: the text a document is judged by."""
    return "\n".join(p for p in pages if p and p.strip())


def _extract(extractor: Extractor, fallback: Extractor | None, min_chars: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                data = bytes(content)
                try:
                    pages, used = extractor(data), False
                    if fallback is not None and len(joined_text(pages)) <= min_chars:
                        pages, used = fallback(data), True
                    rows.extend((path, i + 1, page, used, None) for i, page in enumerate(pages))
                except Exception as exc:  # one unreadable file is reported, not fatal
                    rows.append((path, None, None, False, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=PAGE_SCHEMA.names)
    return run


def extract_pages(files: DataFrame, extractor: Extractor = form_feed_pages, fallback: Extractor | None = None,
                  min_chars: int = 200) -> DataFrame:
    """One row per page of every file in ``files`` (columns ``path``, ``content``).

    File contents travel to Python in Arrow batches of ``spark.sql.execution.arrow.maxRecordsPerBatch``
    files; for large documents lower that setting so a batch fits in a Python worker's memory.
    """
    return files.select("path", "content").mapInPandas(_extract(extractor, fallback, min_chars), PAGE_SCHEMA)


ship_with_tasks(sys.modules[__name__])
