"""Detect license notices in documents, even when they are reworded or wrapped across lines.

Winnowing (Schleimer, Wilkerson and Aiken 2003) selects a few three-word phrases from each template
for an inverted index. A text containing six consecutive words of a template, or all of a shorter
one, is guaranteed a hit. A chain of successive hits on nearby diagonals forms a candidate, which is
then verified by banded word-level alignment. The index is small and is broadcast, so no shuffle is
needed.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from layover.llm import corpus
from layover.llm.arrays import to_byte_buffer, hash_columns, iter_run_slices
from layover.llm.license_templates import Template, common_templates
from layover.llm.words import NON_ALPHANUMERIC, split_words, text_portions

PHRASE_WORDS = 3
WINNOW_WINDOW = 4
ALIGNMENT_BAND = 12
MIN_COVERAGE = 0.8
MAX_TEMPLATE_BYTES = 16 << 20
MATCH_SCORE, EDIT_COST = 2, 1

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class _HashedTemplate(NamedTuple):
    """A template represented as word hashes."""

    license: str
    words: np.ndarray
    required: list[bool]  # whether each word must appear in a match
    essential: set[int]  # hashes of the required words


class _SeedChain(NamedTuple):
    """A chain of successive seed hits in a template, and the diagonals it spans."""

    hits: int
    origin: tuple[int, int]  # template position and diagonal of the first hit
    low: int
    high: int


def read_templates(spark: SparkSession, pattern: str) -> list[Template]:
    """Read full license texts as templates from UTF-8 files named ``ID`` or ``ID.txt``.

    Braces are treated as punctuation. Raises ``ValueError`` above ``MAX_TEMPLATE_BYTES`` in total.
    """
    files = spark.read.load(pattern, "binaryFile")
    _check_size(files.agg(F.sum("length")).first()[0] or 0)
    license_id = F.regexp_replace(F.substring_index("path", "/", -1), r"\.txt$", "")
    text = F.translate(F.make_valid_utf8(F.col("content").cast("string")), "{}", "()")
    return sorted(map(Template._make, files.select(license_id, text).collect()))


def find_licenses(
    docs: DataFrame,
    templates: Iterable[Template] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id`` and its license ``matches`` in text order.

    A match has a ``license``, the ``coverage`` of the template's words, and ``start`` and ``end``
    (exclusive) offsets in code points. Case, punctuation and layout are ignored. Among overlapping
    matches the best alignment is kept, with ties broken by higher coverage, then template order.
    Every row gets a result regardless of its id; a null or empty text has no matches.

    Raises ``ValueError`` if the templates exceed ``MAX_TEMPLATE_BYTES`` in total.
    """
    templates = common_templates() if templates is None else list(templates)
    index = docs.sparkSession.sparkContext.broadcast(_build_index(templates))

    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        batches = text_portions(texts)
        return pa.concat_arrays(
            [_scan(texts[batch], *index.value, min_coverage) for batch in batches]
        )

    return docs.select("doc_id", scan("text").alias("matches"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license notice with its span and coverage, or nulls if a document has none."""
    return find_licenses(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("matches").cast("long").alias("n_matches"),
        F.inline_outer("matches"),
    )


def winnow(hashes: Sequence[int], window_size: int = WINNOW_WINDOW) -> set[int]:
    """Return the position of each window's rightmost minimum hash; short input is one window."""
    positions = range(len(hashes))
    windows = (
        positions[start : start + window_size]
        for start in range(max(len(hashes) - window_size, 0) + 1)
    )
    return {min(reversed(window), key=hashes.__getitem__) for window in windows}


def align(
    template: Sequence[int],
    required: Sequence[bool],
    text: Sequence[int],
    low: int,
    high: int,
) -> tuple[int, int, int, int, int]:
    """Find the best local alignment within the diagonals ``low`` to ``high``.

    A diagonal is a text position minus a template position. Returns the score, the number of
    required words matched, the total number of words matched, and the start and end in ``text``.
    """
    best, prev_row = (0, 0, 0, 0, 0), {}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(i + low, 0), min(i + high + 1, len(text))):
            cell = max(prev_row.get(j - 1, ()), prev_row.get(j, ()), row.get(j - 1, ()))
            cell = (
                (cell[0] - EDIT_COST, *cell[1:]) if cell and cell[0] > EDIT_COST else ()
            )
            if text[j] == word:
                score, n_required, n_matched, start = prev_row.get(j - 1, (0, 0, 0, j))
                extended = (
                    score + MATCH_SCORE,
                    n_required + required[i],
                    n_matched + 1,
                    start,
                )
                cell = max(cell, extended)
                best = max(best, (*cell, j + 1))
            if cell:
                row[j] = cell
        prev_row = row
    return best


def _check_size(n_bytes: int) -> None:
    if n_bytes > MAX_TEMPLATE_BYTES:
        raise ValueError(f"templates may hold at most {MAX_TEMPLATE_BYTES} bytes")


def _build_index(
    templates: Sequence[Template],
) -> tuple[list[_HashedTemplate], dict[int, list[tuple]]]:
    """Return the hashed templates and the (template id, position) postings per fingerprint."""
    _check_size(sum(len(template.text.encode()) for template in templates))
    hashed_templates, postings = [], defaultdict(list)
    for template_id, (license_id, text) in enumerate(templates):
        words = split_words(pa.array(re.split("[{}]", text)), NON_ALPHANUMERIC)
        if len(words.ids) < PHRASE_WORDS:
            raise ValueError(
                f"a template of {license_id} has fewer than {PHRASE_WORDS} words"
            )
        hashes = words.hashes()
        required = words.texts() % 2 == 1
        required_hashes = set(hashes[required].tolist())
        hashed_templates.append(
            _HashedTemplate(license_id, hashes, required.tolist(), required_hashes)
        )
        phrase_hashes = _hash_phrases(hashes).tolist()
        for position in winnow(phrase_hashes):
            postings[phrase_hashes[position]].append((template_id, position))
    return hashed_templates, dict(postings)


def _hash_phrases(hashes: np.ndarray) -> np.ndarray:
    n_phrases = max(len(hashes) - PHRASE_WORDS + 1, 0)
    return hash_columns(
        hashes[offset : offset + n_phrases] for offset in range(PHRASE_WORDS)
    )


def _scan(
    texts: pa.Array, hashed_templates: list, postings: dict, min_coverage: float
) -> pa.Array:
    words, (data, offsets) = split_words(texts, NON_ALPHANUMERIC), to_byte_buffer(texts)
    hashes = words.hashes()
    word_sizes = pc.binary_length(words.distinct).to_numpy()
    phrase_hashes = _hash_phrases(hashes)
    hits = np.flatnonzero(
        pc.is_in(phrase_hashes, pa.array(postings.keys(), pa.uint64()))
    )
    text_indices = words.bounds.searchsorted(hits, "right") - 1
    matches = [[] for _ in range(len(texts))]
    for hit_slice in iter_run_slices(text_indices):
        text_index = text_indices[hit_slice.start]
        text_start, text_end = words.bounds[text_index : text_index + 2].tolist()
        seeds = [
            (template_id, position, hit - text_start - position)
            for hit in hits[hit_slice].tolist()
            for template_id, position in postings[int(phrase_hashes[hit])]
        ]
        alignments = _align_all(
            hashes[text_start:text_end], seeds, hashed_templates, min_coverage
        )
        # UTF-8 continuation bytes begin with the bits 10; all others begin a code point.
        char_starts = np.flatnonzero(
            data[offsets[text_index] : offsets[text_index + 1]] >> 6 != 2
        )
        for start, end, license_id, coverage in _remove_overlaps(
            alignments, text_end - text_start
        ):
            byte_span = (
                words.starts[[text_start + start, text_start + end - 1]]
                - offsets[text_index]
            )
            byte_span[1] += word_sizes[words.ids[text_start + end - 1]]
            matches[text_index].append(
                (license_id, coverage, *char_starts.searchsorted(byte_span).tolist())
            )
    return pa.array(matches, _MATCHES_TYPE)


def _align_all(
    text: np.ndarray,
    seeds: list[tuple],
    hashed_templates: list[_HashedTemplate],
    min_coverage: float,
) -> Iterator[tuple]:
    """Yield qualifying alignments around ``seeds``, given as (template id, position, diagonal)."""
    for template_id, template_seeds in groupby(sorted(seeds), itemgetter(0)):
        license_id, template, required, required_hashes = hashed_templates[template_id]
        for low, high in _bands(
            template_seeds, min(len(template) // 2, ALIGNMENT_BAND)
        ):
            offset = max(low, 0)
            window = text[offset : high + len(template)]
            band = (low - offset, high - offset)
            if required_hashes and not required_hashes.issubset(window.tolist()):
                continue
            if not _can_reach_min_coverage(template, window, *band, min_coverage):
                continue
            alignment = align(template.tolist(), required, window.tolist(), *band)
            score, n_required, n_matched, start, end = alignment
            coverage = n_matched / len(template)
            if n_required == sum(required) and coverage >= min_coverage and n_matched:
                yield -score, -coverage, template_id, offset + start, offset + end, license_id


def _bands(seeds: Iterable[tuple], margin: int) -> set[tuple[int, int]]:
    """Return the band around the longest chain from each origin, for one template's sorted seeds.

    A long license repeats its own phrases, which scatters hits across all diagonals. Those hits
    rarely chain together, so they don't widen the band of the main chain through the license.
    """
    latest_by_diagonal, longest_by_origin = {}, {}
    for position, position_seeds in groupby(seeds, itemgetter(1)):
        extended = {}
        for *_, diagonal in position_seeds:
            nearby = filter(
                None,
                map(
                    latest_by_diagonal.get,
                    range(diagonal - margin, diagonal + margin + 1),
                ),
            )
            empty_chain = _SeedChain(0, (position, diagonal), diagonal, diagonal)
            hits, origin, low, high = max(nearby, default=empty_chain)
            extended[diagonal] = _SeedChain(
                hits + 1, origin, min(low, diagonal), max(high, diagonal)
            )
            longest_by_origin[origin] = max(
                longest_by_origin.get(origin, ()), extended[diagonal]
            )
        latest_by_diagonal |= extended
    return {
        (chain.low - margin, chain.high + margin)
        for chain in longest_by_origin.values()
    }


def _can_reach_min_coverage(
    template: np.ndarray, text: np.ndarray, low: int, high: int, min_coverage: float
) -> bool:
    """Return whether enough template words occur within the band, ignoring their order."""
    if len(text) / len(template) < min_coverage:
        return False
    present = np.zeros(len(template), bool)
    for diagonal in range(max(low, -len(template)), min(high, len(text)) + 1):
        start = max(-diagonal, 0)
        end = min(len(template), len(text) - diagonal)
        present[start:end] |= (
            template[start:end] == text[start + diagonal : end + diagonal]
        )
    return np.count_nonzero(present) / len(template) >= min_coverage


def _remove_overlaps(alignments: Iterable[tuple], n_words: int) -> list[tuple]:
    covered, selected = np.zeros(n_words, bool), []
    for _, negated_coverage, _, start, end, license_id in sorted(alignments):
        if not covered[start:end].any():
            covered[start:end] = True
            selected.append((start, end, license_id, -negated_coverage))
    return sorted(selected)
