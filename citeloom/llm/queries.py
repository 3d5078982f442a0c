"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm.chat import (
    ChatTemplate,
    events_from_turns,
    format_chats,
    turn_to_part,
)
from citeloom.llm.codes import encode_vectors, train_codebooks
from citeloom.llm.columns import join_lookup, with_struct_fields
from citeloom.llm.decontamination import find_contamination
from citeloom.llm.dedup import group_near_duplicates
from citeloom.llm.extraction import extract_main_text
from citeloom.llm.mixing import round_robin_weights, plan_mix, fallback_key, word_count
from citeloom.llm.page_labels import label_by_quality
from citeloom.llm.quality import BASE_RULES, evaluate_quality
from citeloom.llm.secrets import BASE_RULES as BASE_SECRETS
from citeloom.llm.secrets import scan_secrets
from citeloom.llm.simhash import group_by_simhash
from citeloom.llm.tables import load_corpus_table
from citeloom.llm.tokens import Vocabulary, count_tokens
from citeloom.llm.toxicity import score_toxicity, train_toxicity
from citeloom.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from citeloom.llm.vectors import quantize_to_grid, filter_valid_vectors
from citeloom.llm.whitening import fit_whitening, identity_error, whiten
from citeloom.workspace import materialize, materialize_lookup

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7
TOKEN_LIMIT = 512
WHITENED_COMPONENTS = 32
# Embeddings are quantized to this integer grid before whitening.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest for the three base secret kinds, plus spans for all kinds."""
    base_kinds = [rule.kind for rule in BASE_SECRETS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scan_secrets(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(load_corpus_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails a base rule, and whether it passes all rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = evaluate_quality(
        load_corpus_table(spark, data_dir, "documents"), report=metrics
    )
    base_failed = F.greatest(*(rule.rejects(quality_df) for rule in BASE_RULES))
    return quality_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask, splitting long conversations into parts."""
    return format_chats(
        events_from_turns(load_corpus_table(spark, data_dir, "conversations"))
    )


def chat_digests(
    events: DataFrame, formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse an event log's formatted conversations into counts and digests of their turns and trained text.

    Partial digests cannot be merged, so the few multi-part conversations are concatenated before hashing.
    For single-part conversations, the digests are shuffled instead of the text.
    """
    part = turn_to_part(F.col("turn"))
    split_flags_df = events.groupBy("conv_id").agg(
        (F.min(part) < F.max(part)).alias("is_split")
    )
    parts_df = join_lookup(
        formatted_df,
        materialize_lookup(split_flags_df.filter("is_split")),
        "split",
        conv_id=F.col("conv_id"),
    )
    lines = F.transform(
        template.parse(F.col("text")),
        lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"]),
    )
    trained_text = template.trained_text(F.col("text"), F.col("loss_spans"))
    parsed_df = with_struct_fields(
        parts_df, F.struct(lines.alias("lines"), trained_text.alias("trained"))
    )

    def compute_digest(text: Column) -> Column:
        is_split = F.col("split").isNotNull()
        part_texts = F.sort_array(
            F.collect_list(F.when(is_split, F.struct("part", text.alias("text"))))
        )["text"]
        return F.coalesce(
            F.max(F.when(~is_split, F.sha2(text, 256))),
            F.sha2(F.array_join(part_texts, ""), 256),
        )

    return parsed_df.groupBy("conv_id").agg(
        F.sum(F.size("lines")).alias("n_turns"),
        compute_digest(F.array_join("lines", "")).alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        compute_digest(F.col("trained")).alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it contributes to the mix."""
    docs = load_corpus_table(spark, data_dir, "documents")
    doc_sizes_df = materialize(
        docs.select(
            "doc_id",
            "source",
            word_count().alias("size"),
            fallback_key(docs).alias("text"),
        )
    )
    return plan_mix(
        doc_sizes_df, F.col("size"), round_robin_weights(*SOURCE_WEIGHTS)
    ).select(
        "doc_id",
        "size",
        "source_size",
        F.col("targets")[0].alias("target"),
        (F.col("copies")[0] * F.col("size")).alias("taken"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using static rules, falling back to templates learned from page quality."""
    pages = load_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    classified_df = classify_urls(
        materialize(label_by_quality(pages)), URL_RULES, F.col("bad")
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one third of the labels held out.

    Documents with a null ID are also scored. They belong to neither split, so ``held_out`` is null.
    """
    docs, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return group_near_duplicates(load_corpus_table(spark, data_dir, "documents"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and item overlap with the benchmark, and its longest exact match length."""
    contamination_df = find_contamination(
        *(
            load_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    vocabulary = Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    counts_df = count_tokens(
        load_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_by_simhash(load_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's code and quantization error, with the total error for its label."""
    vectors = filter_valid_vectors(load_corpus_table(spark, data_dir, "embeddings"))
    codebooks = train_codebooks(vectors)
    encoded_df = materialize(
        encode_vectors(vectors, codebooks).select("vec_id", "label", "code", "error")
    )
    label_errors_df = materialize_lookup(
        encoded_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return join_lookup(
        encoded_df, label_errors_df, "totals", label=F.col("label")
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "totals.label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's whitened value for each leading component.

    ``deviation`` is a vector's squared distance from the mean, multiplied by ``n`` squared. It is exact, or
    null if it would overflow a long.
    """
    valid_df = filter_valid_vectors(load_corpus_table(spark, data_dir, "embeddings"))
    vectors = materialize(
        valid_df.select(
            "vec_id",
            quantize_to_grid("embedding", GRID_STEPS, GRID_ORIGIN).alias("embedding"),
        )
    )
    model = fit_whitening(vectors, WHITENED_COMPONENTS)
    whitened_df = whiten(vectors, model, with_deviation=True)
    return whitened_df.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )
