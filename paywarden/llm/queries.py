"""Queries that apply each operator in this package to a full table of a snapshot.

Each query takes ``(spark, data_dir)``. Where a result, or its leading columns, can be expressed in
SQL, a constant next to the function holds a DuckDB reference query, written for clarity rather
than scale.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.llm import warc
from paywarden.llm.batches import configure_arrow_batch_size
from paywarden.llm.decontamination import find_contamination
from paywarden.llm.language import train_language_identifier
from paywarden.llm.license_templates import BASE_PHRASES
from paywarden.llm.licenses import scan_licenses
from paywarden.llm.lm_scoring import score_texts
from paywarden.llm.mixing import mix_sources
from paywarden.llm.near_duplicates import near_duplicate_groups
from paywarden.llm.ngram_model import train_ngram_model
from paywarden.llm.quality import MIN_QUALITY_SCORE, train_quality_model
from paywarden.llm.search import quantise_vector, top_k
from paywarden.llm.tables import held_out, read_table
from paywarden.workspace import new_work_path

_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_RUNS_SQL = (
    "list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])"
)


def _to_sorted_csv(values: Column) -> Column:
    """Deduplicate an array, sort its values as strings and join them with commas."""
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(4))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", held_out(4), "score", predicted)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise_vector("embedding").alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, training on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_identifier(docs.filter(~held_out(4)))
    return model.predict(docs).select("doc_id", held_out(4), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model of 6/7 of the corpus."""
    configure_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents")
    model = train_ngram_model(docs.filter(~held_out(7)))
    train_tokens = F.lit(model.total_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, and hash the matching item ids."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_to_sorted_csv(F.col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id, {_PLAIN_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark
), windows AS (
    SELECT item_id, size, unnest({_RUNS_SQL}) AS run FROM items WHERE size > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first, unnest({_RUNS_SQL}) AS run
    FROM docs, (SELECT DISTINCT size FROM windows)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS word
    FROM runs JOIN windows USING (run)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, count(DISTINCT item) AS items_hit,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
    coalesce(items_hit, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's common licence positions, matched labels and highest similarity."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        _to_sorted_csv(base_matches["label"]).alias("base_labels"),
        _to_sorted_csv(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_SPACED_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM docs
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, size
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then look each up in the index and read it back."""
    pages = read_table(spark, data_dir, "pages")
    archive_path = new_work_path(spark, "web-archive")
    warc.write_archive(pages, archive_path)
    return warc.read_pages(
        warc.find_captures(pages, archive_path), archive_path
    ).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
referring AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training order for all documents, upsampling small sources."""
    return mix_sources(
        read_table(spark, data_dir, "documents").select("doc_id", "source")
    )
