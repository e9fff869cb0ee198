"""Jobs that run the corpus operators on the tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm import bpe
from kerbline.llm.embeddings import find_similar_vectors
from kerbline.llm.exact_copies import find_exact_duplicates
from kerbline.llm.frames import CountedCheckpoint, broadcast_or_salted_join, word_count
from kerbline.llm.language import identify_language, train_language_id
from kerbline.llm.licences import scan_licences, train_licence_scanner
from kerbline.llm.mixing import MixConfig, plan_mix, prose_quality, cyclic_weights
from kerbline.llm.near_duplicates import Similarity, find_near_duplicates
from kerbline.llm.quality import score_quality, train_quality
from kerbline.llm.sharding import assign_shards
from kerbline.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from kerbline.sources.parquet import table_path
from kerbline.storage.scratch import materialize

SHARDS = 16
SIMILARITY_THRESHOLD = 0.95
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
RECIPE = MixConfig(cyclic_weights([1, 2, 3]), share=1.0, max_epochs=3)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(True),
    )


def _is_label_held_out() -> Column:
    return is_held_out(4, 2)


def get_training_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join the texts in the training folds to their labels. Conflicting labels resolve to the maximum."""
    train_labels = labels.where(F.isnotnull(label_col) & ~_is_label_held_out())
    doc_labels = CountedCheckpoint(
        train_labels.groupBy("doc_id").agg(F.max(label_col).alias(label_col))
    )
    train_texts = docs.select("doc_id", "text").where(~_is_label_held_out())
    return broadcast_or_salted_join(
        train_texts, doc_labels.rows, "doc_id", at_most=doc_labels.count
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        predicted,
        *extra_cols
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count."""
    assigned = assign_shards(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), shards
    )
    return assigned.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return each embedding's near-duplicate count by cosine similarity, connected component and keep flag."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their positions in the text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return scan_licences(docs, train_licence_scanner(docs)).select(
        "doc_id", "licence", "licences", "findings"
    )


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score each document's quality with a model trained on the labels of three of the four folds."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    model = train_quality(
        get_training_texts(
            docs, read_corpus_table(spark, data_dir, "labels"), "quality"
        )
    )
    return _select_predictions(score_quality(docs, model), threshold)


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity tagger on the labels of three of the four folds."""
    return train_toxicity(
        get_training_texts(
            docs, read_corpus_table(docs.sparkSession, data_dir, "labels"), "toxic"
        )
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each document's toxicity score and the offsets of its toxic spans."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return _select_predictions(
        score_toxicity(docs, fit_toxicity_model(docs, data_dir)), threshold, "spans"
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Return each document's near-duplicate component and keep flag, at a Jaccard similarity threshold of 0.8."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), Similarity(shingle_words)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words each document contributes to a corpus-sized data mix, capped at three epochs."""
    metrics = word_count("text").alias("size"), prose_quality("text").alias("quality")
    doc_metrics = materialize(
        read_corpus_table(spark, data_dir).select("doc_id", "source", *metrics)
    )
    mix_plan = plan_mix(doc_metrics, RECIPE, F.col("size"), F.col("quality"))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with the same text, ignoring ASCII case."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def with_token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, the token count, and SHA-256 digests of the ids and the decoded bytes."""
    encoded = bpe.encode(
        docs, bpe.Tokenizer.from_file(VOCABULARY_FILE, tokenizer_dir), verify=True
    )
    digests = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests to verify the token ids and the decoding round trip."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return with_token_digests(docs, tokenizer_dir).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the ``lang`` labels of two of the three folds."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out(3, 1).alias("held_out")
    )
    predictions = identify_language(docs, train_language_id(docs.where("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )
