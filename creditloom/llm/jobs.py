"""Jobs that run each operator on a full table in a corpus folder, using production settings.

The folder contains the Parquet tables ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``,
``quality``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings`` (``vec_id``,
``embedding``). A job requires only the tables it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from creditloom.llm import packing, piece_codec, pivot_search, quality_rules, url_filter
from creditloom.llm.main_text import BlockLabeller
from creditloom.llm.near_duplicates import find_near_duplicate_classes
from creditloom.llm.quality_classifier import QualityClassifier
from creditloom.llm.tasks import configure_arrow_batch_size
from creditloom.llm.token_counts import count_tokens
from creditloom.llm.token_store import TokenStore
from creditloom.llm.vocabularies import TOKEN_ID_DTYPE
from creditloom.operators.frames import literal_rows
from creditloom.storage.scratch import create_scratch_folder

# Crawl policy as (host, path, verdict) rules.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Embeddings whose id is a multiple of this value are used as queries.
QUERY_INTERVAL = 50


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Set the session's Arrow batch size for text and read table ``name`` from ``folder``."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    return count_tokens(read_table(spark, folder, "documents"))


def fit_quality_model(spark: SparkSession, folder: str) -> QualityClassifier:
    """Fit the quality classifier on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return QualityClassifier.fit(read_table(spark, folder, "documents"), train_labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with the quality classifier and flag those in the holdout set."""
    scored = fit_quality_model(spark, folder).classify(
        read_table(spark, folder, "documents")
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out to evaluate the classifier."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base counts and whether it passes the weighted quality rule vote."""
    return quality_rules.evaluate_quality(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document to SentencePiece ids and check whether they decode back to its text."""
    return piece_codec.encode(read_table(spark, folder, "documents"))


def stored_token_ids(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read them back and list each with a checksum.

    Without ``output``, the store is written to scratch space and lasts until the application ends.
    """
    docs = read_table(spark, folder, "documents")
    stored = TokenStore.write(docs, output or create_scratch_folder(spark)).read()
    n_tokens = (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    return stored.select("doc_id", "start", n_tokens.alias("n_tokens"), _checksum())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, folder, "pages")
    return BlockLabeller.fit(pages).extract(pages)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Build packed and padded training sequences of 2,048 tokens."""
    return packing.assemble_sequences(
        packing.pack_documents(read_table(spark, folder, "documents"))
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of ``docs``, with a checksum in place of their token ids."""
    return packing.pack_documents(docs).select(
        "doc_id", "start", "length", _checksum(), "doc_tokens", "sequence_id", "offset"
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return find_near_duplicate_classes(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding."""
    quantized = pivot_search.quantize_embeddings(
        read_table(spark, folder, "embeddings")
    )
    return pivot_search.search_top_k(
        quantized, quantized.filter(col("vec_id") % QUERY_INTERVAL == 0)
    )


def url_verdicts(
    spark: SparkSession, folder: str, *, block_list: str | None = None
) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to the block list if none match."""
    blocked_urls = spark.read.parquet(block_list) if block_list else None
    return url_filter.evaluate_urls(
        read_table(spark, folder, "pages"), build_url_rules(spark), blocked_urls
    )


def build_url_rules(spark: SparkSession) -> DataFrame:
    """Return :data:`URL_RULES` as a DataFrame."""
    return literal_rows(
        spark, URL_RULES, host="string", path="string", verdict="string"
    )


def _checksum() -> Column:
    return crc32("ids").alias("ids_crc32")
