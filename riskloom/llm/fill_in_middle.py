"""Build fill-in-the-middle (FIM) training examples (Bavarian et al., 2022) using a secondary sort.

1. Each text is split into a prefix, a middle and a suffix, and each section into pieces with a bounded number of
   units. Pieces are keyed by document and by position in the output.
2. A single shuffle partitions by document and sorts by position with `repartition(...).sortWithinPartitions(...)`, the
   DataFrame equivalent of `repartitionAndSortWithinPartitions`. The pieces are streamed into a digest of the output.
3. The same stream is parsed using only its sentinels and form, producing segments keyed by section.
4. A second sort within the same partitions streams the segments into a digest of the restored text.

After the first step, no task needs a whole text in memory unless the `output` column is requested.
"""

import hashlib
import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.batches import BATCH_BYTES, ID, text_or_empty
from riskloom.runtime import ship_package

PREFIX, MIDDLE, SUFFIX = range(3)
PLAIN = "plain"
# Output order of the sections for each form. A plain text has no sentinels and is treated as a single prefix.
SECTION_ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE), PLAIN: ()}

# These keys sort before all piece positions and sections.
_HEADER, _OUTPUT = -2, -1
# A text digest distinguishes rows with the same id. The input partition id spreads duplicate rows across partitions.
_DOCUMENT_KEY = (ID, "version", "origin")
_LAYOUT_TYPE = "struct<n_units: long, form: string, prefix_chars: long, middle_chars: long>"
_PIECE_SCHEMA = f"{ID} long, version binary, origin int, position long, layout {_LAYOUT_TYPE}, content binary"
_HEADER_TYPE = f"struct<{ID}: long, layout: {_LAYOUT_TYPE}, output_sha256: string, n_copies: long>"
_SEGMENT_SCHEMA = f"serial long, section int, position long, heading {_HEADER_TYPE}, content binary"
_EXAMPLE_SCHEMA = f"heading {_HEADER_TYPE}, restored_sha256 string, output binary"
_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_ROW_BYTES = 128


@dataclass(frozen=True)
class InfillSettings:
    """Settings for generating FIM examples. A unit is a run of ASCII letters or any other single character.

    Attributes:
        seed: Combined with the document id to determine the two split points and the form.
        infill_percent: The percentage of texts that are rearranged.
        suffix_first_percent: The percentage of rearranged texts that use the form `spm` rather than `psm`.
        sentinels: The tokens that mark the start of the prefix, the middle and the suffix. They must not overlap.
        piece_units: The maximum number of units per piece. Does not affect results.
    """

    seed: int = 1
    infill_percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    piece_units: int = 4096

    def __post_init__(self):
        for (i, left), (j, right) in product(enumerate(self.sentinels), repeat=2):
            overlaps = any(right.startswith(left[start:]) for start in range(1, len(left)))
            if overlaps or (i != j and left in right):
                raise ValueError(f"The sentinels {left!r} and {right!r} can overlap, so outputs would be ambiguous.")


class _Layout(NamedTuple):
    n_units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None


def fill_in_middle(docs: DataFrame, settings: InfillSettings = InfillSettings(), with_output: bool = True) -> DataFrame:
    """Return one FIM example per row, with a round-trip checksum to verify that the text can be restored.

    The columns are `doc_id`, `n_units`, `form`, `prefix_chars` and `middle_chars` (null for the form `plain`),
    `output_sha256`, `restored_sha256` and, if `with_output` is set, `output`. Other columns are dropped.

    Texts that are null, empty or contain a sentinel stay plain. A null id is treated as an empty string when seeding.
    Rows with the same id get the same random draws but are processed separately, and duplicate rows are preserved.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(ID).cast("long"), F.spark_partition_id(), text_or_empty().cast("binary"))
    pieces = _map_partition_rows(texts.toDF(ID, "origin", "content"), partial(_split_documents, settings), _PIECE_SCHEMA)
    pieces = pieces.repartition(*_DOCUMENT_KEY).sortWithinPartitions(*_DOCUMENT_KEY, "position")
    segments = _map_partition_rows(pieces, partial(_assemble_outputs, settings, with_output), _SEGMENT_SCHEMA)
    examples = _map_partition_rows(segments.sortWithinPartitions("serial", "section", "position"), _restore_examples, _EXAMPLE_SCHEMA)
    output_cols = [F.col("output").cast("string")] if with_output else []
    return examples.select(f"heading.{ID}", "heading.layout.*", "heading.output_sha256", "restored_sha256", *output_cols)


def restore_text(output: Column, form: Column, settings: InfillSettings = InfillSettings()) -> Column:
    """Reconstruct the original text of a stored example. Returns null if the output is null or the form is unknown."""
    parts = F.split(output, "|".join(map(re.escape, settings.sentinels)))
    text = F.when(form == PLAIN, output)
    for name, order in SECTION_ORDERS.items():
        if order:
            sections = (F.get(parts, order.index(section) + 1) for section in sorted(order))
            text = text.when(form == name, F.concat(*sections))
    return text


def split_by_sentinels(pieces: Iterable[bytes], form: str, settings: InfillSettings) -> Iterator[tuple[int, bytes]]:
    """Parse a streamed output into (section, segment) pairs. Pieces may be split anywhere, even inside a sentinel."""
    expected = [(section, settings.sentinels[section].encode()) for section in reversed(SECTION_ORDERS[form])]
    section, buffer = PREFIX, b""
    for piece in pieces:
        buffer += piece
        while expected and expected[-1][1] in buffer:
            next_section, sentinel = expected.pop()
            before, _, buffer = buffer.partition(sentinel)
            yield section, before
            section = next_section
        sentinel = expected[-1][1] if expected else b""
        partial_match_len = max((size for size in range(len(sentinel)) if buffer.endswith(sentinel[:size])), default=0)
        yield section, buffer[: len(buffer) - partial_match_len]
        buffer = buffer[len(buffer) - partial_match_len :]
    if expected:
        raise ValueError(f"An output of the form {form} lacks the sentinel {expected[-1][1].decode()}.")


def _split_documents(settings: InfillSettings, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a header for every row, plus the pieces of its text unless it duplicates the previous row."""
    prev_key = None
    for doc_id, partition_id, text in rows:
        doc_key = doc_id, hashlib.blake2b(text, digest_size=12).digest(), partition_id
        if doc_key != prev_key:
            prev_key, (layout, pieces) = doc_key, _rearrange_text(text, doc_id, settings)
            yield from ((*doc_key, position, None, piece) for position, piece in pieces)
        yield *doc_key, _HEADER, layout, b""


def _rearrange_text(text: bytes, doc_id: int | None, settings: InfillSettings) -> tuple[_Layout, list[tuple[int, bytes]]]:
    """Sample a text's split points and form, and return its layout and its pieces with their output byte offsets."""
    is_char_start = np.frombuffer(text + b" ", np.uint8) & 0xC0 != 0x80
    is_letter = np.frombuffer((b" " + text + b" ").translate(_IS_LETTER), bool)
    unit_offsets = np.flatnonzero(is_char_start & ~(is_letter[1:] & is_letter[:-1]))
    n_units = len(unit_offsets) - 1

    seed = f"{settings.seed}:{'' if doc_id is None else doc_id}"
    *split_draws, infill_draw, order_draw = np.frombuffer(hashlib.sha256(seed.encode()).digest(), ">u4", 4).tolist()
    sentinels = [sentinel.encode() for sentinel in settings.sentinels]
    if not text or any(sentinel in text for sentinel in sentinels) or infill_draw % 100 >= settings.infill_percent:
        return _Layout(n_units, PLAIN, None, None), _split_into_chunks(text, unit_offsets, 0, settings)

    form = "spm" if order_draw % 100 < settings.suffix_first_percent else "psm"
    split_points = [0, *sorted(draw % (n_units + 1) for draw in split_draws), n_units]
    sections = [unit_offsets[first : last + 1] for first, last in pairwise(split_points)]
    pieces, position = [], 0
    for section in SECTION_ORDERS[form]:
        sentinel, offsets = sentinels[section], sections[section]
        pieces += (position, sentinel), *_split_into_chunks(text, offsets, position + len(sentinel), settings)
        position += len(sentinel) + int(offsets[-1] - offsets[0])
    n_chars = [np.count_nonzero(is_char_start[offsets[0] : offsets[-1]]) for offsets in sections]
    return _Layout(n_units, form, n_chars[PREFIX], n_chars[MIDDLE]), pieces


def _split_into_chunks(text: bytes, unit_offsets: np.ndarray, position: int, settings: InfillSettings) -> list[tuple[int, bytes]]:
    bounds = [*unit_offsets[: -1 : settings.piece_units].tolist(), int(unit_offsets[-1])]
    return [(position + start - bounds[0], text[start:end]) for start, end in pairwise(bounds)]


def _assemble_outputs(settings: InfillSettings, with_output: bool, pieces: Iterator[tuple]) -> Iterator[tuple]:
    """Hash each output incrementally and emit it as segments whose sort keys restore the original text order."""
    for doc_idx, ((doc_id, *_), doc_rows) in enumerate(groupby(pieces, itemgetter(0, 1, 2))):
        # Duplicate rows produce identical pieces, so deduplicate by position.
        by_position = groupby(doc_rows, itemgetter(3))
        _, headers = next(by_position)
        layout, n_copies = next(headers)[4], 1 + sum(1 for _ in headers)
        digest, buffered = hashlib.sha256(), []
        output = _tap_pieces((next(duplicates)[-1] for _, duplicates in by_position), digest.update)
        output = _tap_pieces(output, buffered.append) if with_output else output
        segments = chain(split_by_sentinels(output, layout["form"], settings), ((_OUTPUT, piece) for piece in buffered))
        for position, (section, content) in enumerate(segments):
            if content:
                yield doc_idx, section, position, None, content
        yield doc_idx, _HEADER, 0, (doc_id, tuple(layout.values()), digest.hexdigest(), n_copies), b""


def _tap_pieces(pieces: Iterable[bytes], callback: Callable[[bytes], None]) -> Iterator[bytes]:
    for piece in pieces:
        callback(piece)
        yield piece


def _restore_examples(stretches: Iterator[tuple]) -> Iterator[tuple]:
    for _, doc_rows in groupby(stretches, itemgetter(0)):
        header, digest, output = next(doc_rows)[3], hashlib.sha256(), []
        for _, section, _, _, content in doc_rows:
            (output.append if section == _OUTPUT else digest.update)(content)
        example = header, digest.hexdigest(), b"".join(output)
        yield from (example for _ in range(header["n_copies"]))


def _map_partition_rows(df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema_ddl: str) -> DataFrame:
    """Apply `func` to each partition's rows in order, emitting size-bounded batches. Output rows must end in bytes."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        buffer, n_bytes = [], 0
        for row in func(rows):
            if n_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
                buffer, n_bytes = [], 0
            buffer.append(row)
            n_bytes += len(row[-1]) + _ROW_BYTES
        if buffer:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)

    return df.mapInArrow(process_batches, schema_ddl)
