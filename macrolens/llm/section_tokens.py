"""Token counts of the sections of a document, from one encoding of the whole.

Encoding sections one by one would place other token boundaries at their ends.
Here the whole text is encoded once, every token keeps the span it covers, and
the spans are matched with those of the sections.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.llm.bpe import encoder_for, read_vocabulary, token_lengths
from macrolens.llm.common import map_rows, texts_of


def line_starts(data: bytes) -> np.ndarray:
    """Byte at which each line starts; a line holds its own line feed, and text
    that ends with one has no empty line behind it."""
    starts = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    return np.concatenate([[0], starts[starts < len(data)]]) if data else np.empty(0, np.int64)


def tokens_by_section(token_starts: np.ndarray, section_starts: np.ndarray) -> np.ndarray:
    """Tokens of each section, given the first bytes of tokens and sections.

    A token that crosses a boundary belongs to the section with its first byte.
    """
    return np.diff(np.searchsorted(token_starts, section_starts), append=len(token_starts))


def character_starts(data: bytes) -> np.ndarray:
    """First byte of each code point of UTF-8 text, and the length of the text."""
    data = np.frombuffer(data, np.uint8)
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def fields_as_sections(docs: DataFrame, fields: list[str], separator: str = "\n") -> DataFrame:
    """``doc_id``, the ``text`` of several text columns as one, and their ``sections``.

    Null fields are left out, with their separator; empty ones are sections of no length.
    """
    present = [F.col(f).isNotNull() for f in fields]
    sizes = [F.when(p, F.char_length(f) + len(separator)).otherwise(0) for p, f in zip(present, fields)]
    spans = []
    for i, f in enumerate(fields):
        start = sum(sizes[:i], F.lit(0))
        spans.append(F.when(present[i], F.struct(
            F.lit(f).alias("name"), start.cast("long").alias("start_char"),
            (start + F.char_length(f)).cast("long").alias("end_char"))))
    return docs.select("doc_id", F.concat_ws(separator, *fields).alias("text"),
                       F.filter(F.array(*spans), lambda s: s.isNotNull()).alias("sections"))


def count_by_section(docs: DataFrame, rank_file: str, crossing: str = "first") -> DataFrame:
    """``doc_id, section, name, start_char, end_char, n_tokens`` for each given section.

    ``docs`` has an array ``sections`` of ``name, start_char, end_char`` beside its
    text: code points from 0, the end exclusive.  Sections may overlap, repeat and leave
    gaps.  A token that crosses a boundary belongs where its ``first`` or its ``last``
    byte lies, as ``crossing`` says, so sections that cover a text without overlap add
    up to its tokens.  A null start or end is that of the text, and what reaches beyond
    the text is ignored.  Null texts are empty; rows without sections give none.
    """
    if crossing not in ("first", "last"):
        raise ValueError("crossing is 'first' or 'last'")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def make():
        encoder = encoder_for(vocabulary.value)
        lengths = token_lengths(vocabulary.value)

        def work(batch):
            names, starts, ends = (batch.column(c).to_pylist() for c in ("name", "start_char", "end_char"))
            counts = []
            for text, first, last in zip(texts_of(batch), starts, ends):
                at = character_starts(text.encode("utf-8"))
                sizes = lengths[encoder.encode(text)]
                places = np.cumsum(sizes) - (sizes if crossing == "first" else 1)

                def before(characters, missing):
                    inside = [missing if c is None else min(max(c, 0), len(text)) for c in characters]
                    return np.searchsorted(places, at[np.array(inside, np.int64)])

                counts.append(np.maximum(before(last, len(text)) - before(first, 0), 0).tolist())
            return [batch.column("doc_id"), names, starts, ends, counts]

        return work

    columns = {"name": "string", "start_char": "long", "end_char": "long"}
    given = docs.where(F.size("sections") > 0).select("doc_id", "text", *[
        F.col(f"sections.{c}").cast(f"array<{kind}>").alias(c) for c, kind in columns.items()])
    numbers = pa.list_(pa.int64())
    counted = map_rows(given, make, "doc_id long, name array<string>, start_char array<long>, "
                                    "end_char array<long>, n_tokens array<long>",
                       pa.schema([("doc_id", pa.int64()), ("name", pa.list_(pa.string())),
                                  ("start_char", numbers), ("end_char", numbers), ("n_tokens", numbers)]))
    return counted.select("doc_id", F.posexplode(F.arrays_zip(*columns, "n_tokens")).alias("section", "s")
                          ).select("doc_id", "section", "s.*")


def count_by_line(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, section, start_char, end_char, n_tokens`` for each line of each text.

    ``section`` counts from 0; the span is in code points, its end exclusive.
    The counts of a document add up to the tokens of its whole text.  Null and
    empty texts have no sections.  Every row is counted for itself; other
    columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def make():
        encoder = encoder_for(vocabulary.value)
        lengths = token_lengths(vocabulary.value)

        def work(batch):
            ends, counts = [], []
            for text in texts_of(batch):
                sections = line_starts(text.encode("utf-8"))
                sizes = lengths[encoder.encode(text)]
                counts.append(tokens_by_section(np.cumsum(sizes) - sizes, sections))
                ends.append(np.cumsum([len(x) + 1 for x in text.split("\n")][:len(sections)]))
                if len(sections):
                    ends[-1][-1] = len(text)
            rows = np.cumsum([0] + [len(c) for c in counts]).astype(np.int32)
            pack = lambda parts: pa.ListArray.from_arrays(
                pa.array(rows), pa.array(np.concatenate(parts or [[]]).astype(np.int64)))
            return [batch.column("doc_id"), pack(ends), pack(counts)]

        return work

    counted = map_rows(docs.select("doc_id", "text"), make,
                       "doc_id long, ends array<long>, counts array<long>",
                       pa.schema([("doc_id", pa.int64()), ("ends", pa.list_(pa.int64())),
                                  ("counts", pa.list_(pa.int64()))]))
    return (counted.select("doc_id", "ends", F.posexplode("counts").alias("section", "n_tokens"))
            .select("doc_id", "section",
                    F.when(F.col("section") == 0, 0).otherwise(F.get("ends", F.col("section") - 1))
                    .cast("long").alias("start_char"),
                    F.get("ends", "section").alias("end_char"), "n_tokens"))
