"""Queries that apply each corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    isnull,
    length,
    lower,
    lpad,
    raise_error,
    sha2,
    size,
    transform,
    when,
)

from hangarcast.llm import (
    contamination,
    language,
    main_text,
    passages,
    personal_data,
    pieces,
    quality,
    simhash,
    top_k,
    warc,
)
from hangarcast.llm.example_notes import generate_example_notes
from hangarcast.llm.example_pages import generate_example_pages
from hangarcast.llm.samples import held_out
from hangarcast.runtime import hadoop_path, scratch_folder

SMALL_FILE_MEGABYTES = 128
QUALITY_THRESHOLD = 0.3
# The vec_id interval between query embeddings, and the number of neighbours per query.
QUERY_SPACING, NEIGHBOURS = 50, 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``.

    Small single-file tables are repartitioned for parallelism. The file may be a single row group,
    which Spark cannot split, and processing text costs far more than shuffling it.
    """
    location = f"{data_dir}/{name}.parquet"
    df, (file_system, path) = spark.read.parquet(location), hadoop_path(spark, location)
    size_mb = file_system.getFileStatus(path).getLen() >> 20
    if 1 < size_mb <= SMALL_FILE_MEGABYTES:
        return df.repartition(min(size_mb, spark.sparkContext.defaultParallelism))
    return df


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ``doc_id`` in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def sampled_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with BPE dropout and report whether the round trip is lossless."""
    docs = read_table(spark, data_dir, "documents")
    tokens = pieces.tokenize(docs, pieces.load_vocabulary(), decode_into="decoded")
    is_lossless = col("decoded").eqNullSafe(col("text")).alias("lossless")
    return tokens.select("doc_id", "token_ids", "n_tokens", is_lossless)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing an exact or edited benchmark item, with the item and position."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination.find_contamination(docs, benchmark)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    corruption_error = raise_error(
        format_string("%s at byte %d of %s", "fault", "offset", "archive")
    )
    page_id = when(isnull("fault"), warc.parse_page_id("record_id")).otherwise(
        corruption_error
    )
    return warc.read_archives(spark, archive_dir).select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, training on common layouts and pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    model = main_text.fit_extractor(
        generate_example_pages(spark).union(main_text.label_by_markup(pages))
    )
    articles = main_text.extract_main_text(pages, model)
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of pattern spans, and all spans as a string."""
    model = personal_data.fit_pii_tagger(generate_example_notes(spark))
    pii_df = personal_data.find_pii(read_table(spark, data_dir, "documents"), model)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    kinds = personal_data.PATTERN_KINDS
    return pii_df.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50+ words that exactly or nearly duplicate one in an earlier document."""
    duplicates = passages.find_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return duplicates.withColumnRenamed("source_id", "source_doc_id")


def repeated_passage_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated passages and the minimum ``doc_id`` in its cluster."""
    return passages.cluster_by_passages(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, fitting on the training split."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = quality.score_quality(
        docs, quality.fit_quality(docs, labels.filter(~held_out()))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by integer inner product, excluding self."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", top_k.quantize("embedding").alias("vector"))
    return top_k.top_k(
        vectors.filter(col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )
