"""Fuzzy matching of licence names and notices in texts by diagonal voting.

1. The rolling word k-grams of each text are joined to the k-grams of the templates.
2. Each match votes for a diagonal: its position in the text minus its position in the template.
   All votes from a verbatim copy fall on one diagonal.
3. An inserted or deleted word shifts later matches to a neighbouring diagonal, so neighbouring
   diagonals that match different parts of a template are merged.
4. Spans with enough votes are verified by word-level alignment with their template.

Only votes are shuffled, unless the candidate spans are too large to broadcast.
"""

from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden.llm.batches import (
    to_list_array,
    to_struct_array,
    make_text_udf,
    temp_column_name,
    with_struct_fields,
)
from paywarden.llm.license_templates import BASE_PHRASES, NOTICES
from paywarden.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    rolling_hashes,
    split_words,
)
from paywarden.operators.frames import broadcast_if_small
from paywarden.workspace import saved_with

# Templates with fewer words than this must match exactly.
_MIN_NOTICE_LENGTH = 8
_MATCH_TYPE = pa.struct(
    [("first_word", pa.int64()), ("end_word", pa.int64()), ("template", pa.int32())]
    + [("label", pa.string()), ("similarity", pa.float64())]
    + [("first_byte", pa.int64()), ("end_byte", pa.int64())]
)
_SCAN_RESULT_SCHEMA = (
    "n_words long, matches array<struct<first_word:long,end_word:long,template:int,"
    "label:string,similarity:double,first_byte:long,end_byte:long>>"
)


class _Template(NamedTuple):
    label: str
    words: list[bytes]
    width: int
    grams: list[int]
    min_similarity: float

    def min_votes(self) -> int:
        """Return the vote threshold, assuming each allowed edit invalidates k of the k-grams."""
        max_edits = int(len(self.words) * (1 / self.min_similarity - 1) + 1e-9)
        return max(1, len(self.grams) - max_edits * self.width)


def _compile_template(
    label: str, text: str, width: int, min_similarity: float
) -> _Template:
    words = split_words(pa.array([text]), ALPHANUMERIC)
    n_words = len(words.starts)
    if not n_words:
        raise ValueError(f"a template of {label} has no words")
    width = min(width, n_words)
    kgrams = (
        rolling_hashes(words.hashes(), words.bounds, width)[0].view("int64").tolist()
    )
    threshold = min_similarity if n_words >= _MIN_NOTICE_LENGTH else 1.0
    return _Template(label, words.spelled(0, n_words), width, kgrams, threshold)


def _hash_kgrams(texts: pa.Array, *, widths: Sequence[int]) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC)
    hashes = words.hashes()
    kgrams = {
        f"of_{width}": rolling_hashes(hashes, words.bounds, width) for width in widths
    }
    return to_struct_array(
        **{
            name: to_list_array(offsets, h.view("int64"))
            for name, (h, offsets) in kgrams.items()
        }
    )


def _collect_diagonal_votes(
    docs: DataFrame, doc_key: Column, templates: Sequence[_Template]
) -> DataFrame:
    """Collect the matched template positions (``places``) per document, template and diagonal."""
    widths = sorted({template.width for template in templates})
    return_type = ", ".join(f"of_{width} array<long>" for width in widths)
    kgram_hashes = make_text_udf(partial(_hash_kgrams, widths=widths), return_type)(
        "text"
    )
    doc_kgrams = (
        docs.select(doc_key.alias("document"), kgram_hashes.alias("rolled"))
        .select("document", F.stack(F.lit(len(widths)), "rolled.*").alias("grams"))
        .select("document", F.posexplode("grams").alias("position", "gram"))
    )
    template_rows = [
        {"gram": kgram, "template": template_index, "place": position}
        for template_index, template in enumerate(templates)
        for position, kgram in enumerate(template.grams)
    ]
    template_kgrams = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(template_rows)
    )
    return (
        doc_kgrams.join(broadcast_if_small(template_kgrams, len(template_rows)), "gram")
        .groupBy(
            "document",
            "template",
            (F.col("position") - F.col("place")).alias("diagonal"),
        )
        .agg(F.collect_set("place").alias("places"))
    )


def _find_candidate_spans(
    diagonals: DataFrame, templates: Sequence[_Template], max_drift: int
) -> DataFrame:
    """Merge neighbouring diagonals and return each document's ``spans`` with enough votes."""
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    within_drift = F.col("diagonal") - F.lag("diagonal").over(window) <= max_drift
    same_band = within_drift & ~F.arrays_overlap("places", F.lag("places").over(window))
    min_votes = F.get(
        F.lit([template.min_votes() for template in templates]), "template"
    )
    return (
        diagonals.withColumn("opens", F.when(same_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(window))
        .groupBy("document", "template", "band")
        .agg(
            F.min("diagonal").alias("lowest"),
            F.max("diagonal").alias("highest"),
            F.sum(F.size("places")).alias("votes"),
        )
        .filter(F.col("votes") >= min_votes)
        .groupBy("document")
        .agg(F.collect_list(F.struct("template", "lowest", "highest")).alias("spans"))
    )


def _align_span(
    words: TokenizedTexts, row: int, span: dict, template: _Template
) -> tuple | None:
    """Align a span with its template; return the match, or None if similarity is too low."""
    text_start, text_end = words.bounds[row : row + 2]
    padding = int(len(template.words) * (1 - template.min_similarity))
    start = max(text_start + span["lowest"] - padding, text_start)
    stop = min(text_start + span["highest"] + len(template.words) + padding, text_end)
    matcher = SequenceMatcher(
        None, words.spelled(start, stop), template.words, autojunk=False
    )
    if not (blocks := matcher.get_matching_blocks()[:-1]):
        return None
    first = start + blocks[0].a
    end = start + blocks[-1].a + blocks[-1].size
    similarity = sum(block.size for block in blocks) / max(
        len(template.words), end - first
    )
    if similarity < template.min_similarity:
        return None
    byte_offsets = (
        words.starts[first] - words.origins[row],
        words.ends[end - 1] - words.origins[row],
    )
    return (
        first - text_start,
        end - text_start,
        span["template"],
        template.label,
        similarity,
        *byte_offsets,
    )


def _verify_candidates(
    texts: pa.Array, spans: pa.Array, *, templates: Sequence[_Template]
) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC)
    alignments = (
        {
            _align_span(words, row, span, templates[span["template"]])
            for span in row_spans or ()
        }
        for row, row_spans in enumerate(spans.to_pylist())
    )
    matches = pa.array(
        [sorted(row_matches - {None}) for row_matches in alignments],
        pa.list_(_MATCH_TYPE),
    )
    return to_struct_array(n_words=words.counts(), matches=matches)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = BASE_PHRASES + NOTICES,
    *,
    width: int = 3,
    max_drift: int = 8,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Scan each full ``text`` for (label, text) templates, adding ``n_words`` and ``matches``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match
    contains the template's index and label, zero-based word and UTF-8 byte offsets, and a
    similarity: the number of aligned words divided by the length of the template or the span,
    whichever is longer. Templates under eight words must match exactly. All matches are returned,
    including overlapping ones, sorted by first word, then length, then template index.

    ``docs`` must also have a ``doc_id``, which may be null or duplicated; each row gets its own
    result. A null text has no words. Existing columns with the output names are replaced.

    Args:
        width: the number of words per k-gram. A shorter template forms a single k-gram.
        max_drift: the maximum number of words that a single edit may insert or delete.
    """
    if not templates or width < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "a scan needs a template, a positive width and a similarity up to 1"
        )
    compiled = [
        _compile_template(label, text, width, min_similarity)
        for label, text in templates
    ]
    doc_key = F.xxhash64("doc_id", "text")
    candidates = _find_candidate_spans(
        _collect_diagonal_votes(docs, doc_key, compiled), compiled, max_drift
    )
    candidates, n_spans = saved_with(
        candidates, F.sum(F.size("spans")), "license-spans"
    )
    key_col = temp_column_name()
    spans_col = temp_column_name()
    candidates = broadcast_if_small(candidates.toDF(key_col, spans_col), n_spans or 0)
    joined = docs.join(candidates, doc_key == F.col(key_col), "left")
    verified = make_text_udf(
        partial(_verify_candidates, templates=compiled), _SCAN_RESULT_SCHEMA
    )("text", spans_col)
    return with_struct_fields(joined, verified).drop(key_col, spans_col)
