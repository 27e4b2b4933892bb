"""Corpus queries: each applies one operator to a whole stored table.

Every function takes ``(spark, folder)``; ``folder`` holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (
    collocations,
    decontaminate,
    language_id,
    lexical_search,
    lm_scoring,
    mixing,
    personal_data,
    quality_model,
    quality_rules,
    secrets,
    simhash,
    url_filter,
    warc,
)
from keyflow.llm.common import in_fold, read_table, word_count
from keyflow.session import materialize, run_folder


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words found in every document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = decontaminate.benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.filter("found.matches.item_id", lambda i: i.isNotNull())))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def quality_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    measured = docs.select("doc_id", quality_rules.text_measures("text").alias("m"))
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    return measured.select(
        "doc_id",
        *(f"m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & quality_rules.passes(F.col("m"))).alias("kept"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document by patterns and by the character model."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    model = secrets.train(secrets.labelled_tokens(docs))
    names = F.array(*map(F.lit, secrets.kinds()))

    def listed(spans) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
        )

    found = docs.select("doc_id", secrets.secret_spans("text", model).alias("s"))
    base = F.filter("s", lambda s: s["kind"] < len(secrets.PATTERNS))
    number = F.transform("s", lambda s: s["kind"])
    counts = [
        F.size(F.array_remove(number, k)).alias(f"n_{name}") for k, (name, *_) in enumerate(secrets.PATTERNS)
    ]
    counts = [(F.size("s") - c).cast("long").alias(f"n_{p[0]}") for c, p in zip(counts, secrets.PATTERNS, strict=True)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))


def quality_by_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document; a quarter of the labels is held out for evaluation."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_fold("doc_id", 4, 2))
    score = quality_model.quality_score(docs, quality_model.fit(docs, labels))
    return docs.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Subword and word likelihood of every document; a seventh is held out of training."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    scored = lm_scoring.score_documents(docs, lm_scoring.load_pieces(), ~in_fold("doc_id", 7, 2))
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document by patterns and by the tagger."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = docs.select("doc_id", personal_data.personal_data(docs, personal_data.fit(docs)).alias("s"))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
        )

    base = F.filter("s", lambda s: s["fixed"])
    number = F.transform(base, lambda s: s["kind"])
    counts = [
        (F.size(number) - F.size(F.array_remove(number, k))).cast("long").alias(f"n_{name}")
        for k, name in enumerate(personal_data.KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))


def web_archive_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC files, read them back and assemble the captures."""
    pages = read_table(spark, folder, "pages", "page_id", "url", "html")
    path = f"{run_folder(spark, 'archive')}/warc"
    warc.write_captures(pages, path)
    content = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": warc.base32_sha1(F.col("payload")),
    }
    captures = warc.assemble_captures(warc.read_records(spark, path), content).select(
        F.regexp_extract(F.get("metadata", F.lit(0)), "page-id: ([^\r\n]+)", 1).alias("page_id"),
        "record_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    )
    captures = materialize(captures.withColumn("page_id", F.expr("try_cast(page_id as bigint)")), "captures")
    answers = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("first_id"),
        F.struct("payload_bytes", "payload_digest").alias("stored"),
    ).dropDuplicates(["refers_to"])  # a repeated page is stored twice under one identifier
    answers = materialize(answers, "answers")  # apart from the join, which then can split a payload with many revisits
    own = F.struct("payload_bytes", "payload_digest")
    return (
        captures.join(answers, "refers_to", "left")
        .withColumn("full", F.when(F.col("record_type") == "revisit", F.col("stored")).otherwise(own))
        .select("page_id", "full.*", "record_type", F.col("first_id").alias("refers_to"))
    )


SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page: by its longest site rule, else by the list of poor hosts.

    A host is poor if at least half of its pages fail the rules of text quality.
    """
    pages = read_table(spark, folder, "pages", "page_id", "url", "html")
    host, path = url_filter.url_parts("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    measures = quality_rules.text_measures(url_filter.visible_text("html"))
    measured = pages.select(host.alias("host"), measures.alias("m"))
    poor = url_filter.keys_that_mostly(measured, "host", ~quality_rules.passes(F.col("m")))
    marked = url_filter.mark_listed(parts, "host", poor)
    rule = url_filter.matching_rule(F.col("host"), F.col("path"), list(SITE_RULES))
    by_rule = F.create_map(*(F.lit(x) for pair in SITE_RULES.items() for x in pair))
    return marked.withColumn("rule", rule).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce(by_rule[F.col("rule")], F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    docs = read_table(spark, folder, "documents", "doc_id", "source", "text")
    sized = materialize(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    targets = mixing.source_targets(sized, F.col("size"))
    mixed = mixing.mix(sized, F.array("source"), F.col("size"), {s: t for s, (_, t) in targets.items()})
    table = spark.createDataFrame([(s, n, t) for s, (n, t) in targets.items()], "s string, source_size long, target double")
    return mixed.join(table, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.size("copies") * F.col("size")).alias("taken")
    )


def languages_by_network(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third is held out of training."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = in_fold("doc_id", 3, 1)
    tagger = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict_language(docs, tagger).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return lexical_search.top_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    found = collocations.collocations(read_table(spark, folder, "documents", "text", "lang"))
    return found.withColumnsRenamed({"group": "lang", "f": "a", "total": "n"}).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
