"""Findings in texts: spans with a kind, in code points, end exclusive."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import slices

Span = tuple[str, int, int]
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def joined(spans: Iterable[Span]) -> list[tuple[int, int]]:
    """The stretches of text that ``spans`` cover, in order and apart."""
    stretches: list[tuple[int, int]] = []
    for start, end in sorted((s, e) for _, s, e in spans):
        if stretches and start < stretches[-1][1]:
            stretches[-1] = (stretches[-1][0], max(end, stretches[-1][1]))
        else:
            stretches.append((start, end))
    return stretches


def parts_outside(start: int, end: int, stretches: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of ``start`` to ``end`` that none of the ``joined`` stretches covers."""
    for at in range(bisect_right(stretches, start, key=lambda x: x[1]), len(stretches)):
        low, high = stretches[at]
        if low >= end:
            break
        if low > start:
            yield start, low
        start = high
    if start < end:
        yield start, end


def free_of(spans: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """The ``spans`` that overlap none of ``taken`` nor an earlier one of their own."""
    kept, stretches, free_from = [], joined(taken), 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= free_from and next(parts_outside(start, end, stretches), None) == (start, end):
            kept.append((kind, start, end))
            free_from = end
    return kept


def covered(text: str, spans: Iterable[Span], mask: str) -> str:
    """``text`` with each stretch of overlapping spans replaced by one ``mask``."""
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda x: x[1]):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def add_findings(rows: DataFrame, find: Callable[[list[str]], list[tuple[list[Span], list[Span]]]],
                 kinds: tuple[str, ...]) -> DataFrame:
    """``doc_id, findings``: what ``find`` sees in each text, by start and then in the order of ``kinds``.

    ``find`` gets the texts of a batch and returns, for each, the spans of fixed patterns and those it adds.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [sorted([(*x, True) for x in base] + [(*x, False) for x in more],
                            key=lambda x: (x[1], kinds.index(x[0]), x[2])) for base, more in find(texts)]
            rows = [[dict(zip(("kind", "start", "end", "base"), x)) for x in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, _ARROW)], ["doc_id", "findings"])

    return rows.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, findings {SPAN_TYPE}")


def listed(findings: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def summary(found: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the base findings by kind, a digest of them, and the list of all findings."""
    base = F.filter("findings", lambda x: x.base)
    kinds = F.transform(base, lambda x: x.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in base_kinds]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))
