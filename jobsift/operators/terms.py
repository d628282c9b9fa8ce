"""Terms of the long text fields: counts, vocabularies and TF-IDF blocks.

A term is a run of two or more Unicode letters, numbers or underscores in
the lower-cased text. Postings are deduplicated by job_id, and each text's terms
are then counted within its row, so a task never holds the terms of more than one
posting. Corpus statistics aggregate by (field, term) with map-side partial
aggregation, so a term found in every posting is combined before it is shuffled.

A vocabulary keeps the top K terms of a field. Each task first cuts its own terms
to K per field, so the ranking that follows sees K rows per task. The kept terms (at
most K per field) are the only thing brought to the driver.
TF-IDF is then computed inside each row by MLlib transformers: no shuffle.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.functions import terms, trim_space
from jobsift.schema import LABEL_SOURCE, TFIDF_FIELDS, TFIDF_WIDTHS, tfidf_name
from jobsift.sources.postings import distinct_postings

VOCABULARY_COLUMNS = ["field", "slot", "term", "total", "df", "idf"]


def field_texts(postings: DataFrame, fields: list[str], extra: list[str] = ()) -> DataFrame:
    """(job_id, extra..., field, terms): the terms of each text field of each row, in order."""
    tokens = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), terms(f).alias("terms")) for f in fields]))
    return (postings.select("job_id", *extra, tokens.alias("ft"))
            .select("job_id", *extra, "ft.field", "ft.terms"))


def field_terms(postings: DataFrame, fields: list[str] = TFIDF_FIELDS) -> DataFrame:
    """(job_id, field, term) per token occurrence of distinct postings."""
    return (field_texts(distinct_postings(postings, list(fields)), fields)
            .select("job_id", "field", F.explode("terms").alias("term")))


def count_terms(rows: DataFrame, fields: list[str], extra: list[str] = ()) -> DataFrame:
    """(job_id, extra..., field, term, tf): how often each term occurs in each row's texts.

    Equal terms stand together in a sorted text, so a term's count is the distance from
    its first place to that of the next term.
    """
    words, starts = F.col("words"), F.col("starts")
    first = F.transform(words, lambda w, i: F.when(~w.eqNullSafe(F.get(words, i - 1)), i))
    counted = F.transform(starts, lambda at, n: F.struct(
        F.get(words, at).alias("term"),
        (F.coalesce(F.get(starts, n + 1), F.size(words)) - at).cast("long").alias("tf")))
    return (field_texts(rows, fields, extra)
            .select("job_id", *extra, "field", F.sort_array("terms").alias("words"))
            .withColumn("starts", F.array_compact(first))
            .select("job_id", *extra, "field", F.inline(counted)))


def term_counts(postings: DataFrame, fields: list[str] = TFIDF_FIELDS) -> DataFrame:
    """(job_id, field, term, tf): how often each term occurs in each posting."""
    return count_terms(distinct_postings(postings, list(fields)), fields)


def without_stop_terms(counts: DataFrame, stop_terms: DataFrame | None) -> DataFrame:
    """Drop stop terms: trimmed, lower-cased like text, per field or for all."""
    if stop_terms is None:
        return counts
    stops = (stop_terms.select(F.lower(trim_space("term")).alias("stop_term"),
                               F.col("field").alias("stop_field"))
             .dropDuplicates())
    # The stop list is a curated word list; its size is checked before it
    # is broadcast, and a large list is joined by shuffle instead.
    small = stops.count() <= 100_000
    stops = F.broadcast(stops) if small else stops
    cond = (F.col("term") == F.col("stop_term")) & (
        F.col("stop_field").isNull() | (F.col("stop_field") == F.col("field")))
    return counts.join(stops, cond, "left_anti")


def term_document_frequency(postings: DataFrame, fields: list[str] = TFIDF_FIELDS) -> DataFrame:
    """(field, term, df, total) over all distinct postings."""
    return (term_counts(postings, fields).groupBy("field", "term")
            .agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total")))


def _width(widths: dict[str, int]):
    width = F.lit(0)
    for f, k in widths.items():
        width = F.when(F.col("field") == f, F.lit(k)).otherwise(width)
    return width


def top_terms_per_field(stats: DataFrame, widths: dict[str, int],
                        score: str = "total") -> DataFrame:
    """The top ``widths[field]`` rows of each field by score, ties by term.

    The largest width is a plain number, which lets Spark cut every task's terms
    down to it before they are shuffled. Slots are then numbered in term order over
    the kept rows.
    """
    rank = F.row_number().over(Window.partitionBy("field").orderBy(F.desc(score), F.asc("term")))
    kept = (stats.where(F.col("field").isin(list(widths))).withColumn("_r", rank)
            .where(F.col("_r") <= max(widths.values())).where(F.col("_r") <= _width(widths))
            .drop("_r"))
    slot = F.row_number().over(Window.partitionBy("field").orderBy("term")) - 1
    return kept.withColumn("slot", slot.cast("int"))


def fit_vocabulary(postings: DataFrame, widths: dict[str, int] = TFIDF_WIDTHS,
                   stop_terms: DataFrame | None = None) -> DataFrame:
    """Per field the top K terms of reviewed postings with df and IDF weight.

    idf = ln((1 + N) / (1 + df)) + 1, where N counts all training postings,
    those with empty text included.
    """
    fields = list(widths)
    train = distinct_postings(postings, fields + [LABEL_SOURCE], F.col(LABEL_SOURCE).isNotNull())
    n_train = F.lit(train.count()).cast("double")
    counts = without_stop_terms(count_terms(train, fields), stop_terms)
    stats = counts.groupBy("field", "term").agg(F.sum("tf").alias("total"),
                                                F.count(F.lit(1)).alias("df"))
    kept = top_terms_per_field(stats, widths)
    idf = F.log((n_train + 1) / (F.col("df") + 1)) + 1
    return kept.select("field", "slot", "term", "total", "df", idf.alias("idf"))


def save_vocabulary(vocabulary: DataFrame, path: str) -> DataFrame:
    vocabulary.coalesce(1).write.mode("errorifexists").parquet(path)
    return vocabulary.sparkSession.read.parquet(path)


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def vocabulary_slots(vocabulary: DataFrame) -> dict[str, list[tuple[str, float]]]:
    """Bring the kept terms to the driver: at most K per field by construction."""
    out: dict[str, list[tuple[str, float]]] = {}
    for r in vocabulary.orderBy("field", "slot").collect():
        out.setdefault(r["field"], []).append((r["term"], float(r["idf"])))
    return out


def _tfidf_field(df: DataFrame, text: str, kept: list[tuple[str, float]], width: int,
                 out: str) -> DataFrame:
    """Add ``out``: a width-long array of L2-normalised TF-IDF weights.

    Term counts, IDF scaling and normalisation are single-pass MLlib
    transformers over each row. Slots past the kept terms are 0.0, and a
    text with none of the kept terms stays all zero.
    """
    if not kept:
        return df.withColumn(out, F.array_repeat(F.lit(0.0), width))
    tok, tf, weighted, unit = (f"_{out}_{s}" for s in ("tok", "tf", "w", "n"))
    counter = CountVectorizerModel.from_vocabulary([t for t, _ in kept], inputCol=tok,
                                                   outputCol=tf)
    scale = ElementwiseProduct(scalingVec=Vectors.dense([w for _, w in kept]),
                               inputCol=tf, outputCol=weighted)
    norm = Normalizer(p=2.0, inputCol=weighted, outputCol=unit)
    staged = norm.transform(scale.transform(counter.transform(df.withColumn(tok, terms(text)))))
    block = vector_to_array(unit)
    pad = width - len(kept)
    if pad > 0:
        block = F.concat(block, F.array_repeat(F.lit(0.0), pad))
    return staged.withColumn(out, block).drop(tok, tf, weighted, unit)


def tfidf_columns(df: DataFrame, vocabulary: DataFrame,
                  widths: dict[str, int] = TFIDF_WIDTHS, flatten: bool = True) -> DataFrame:
    """Add each field's TF-IDF block, as ``<field>_tfidf`` arrays or numbered columns."""
    slots = vocabulary_slots(vocabulary)
    out = df
    for f, w in widths.items():
        out = _tfidf_field(out, f, slots.get(f, []), w, f"{f}_tfidf")
    return flatten_blocks(out, widths) if flatten else out


def flatten_blocks(df: DataFrame, widths: dict[str, int] = TFIDF_WIDTHS) -> DataFrame:
    """Replace each ``<field>_tfidf`` array by numbered columns."""
    cols = [F.col(f"{f}_tfidf")[i].alias(tfidf_name(f, i))
            for f, w in widths.items() for i in range(w)]
    return df.select("*", *cols).drop(*[f"{f}_tfidf" for f in widths])


def tfidf_features(postings: DataFrame, vocabulary: DataFrame,
                   widths: dict[str, int] = TFIDF_WIDTHS) -> DataFrame:
    """One row per distinct posting: job_id and the TF-IDF weight of each vocabulary slot.

    Weights are computed where the texts are read, so repeats are dropped without
    shuffling any text.
    """
    weighted = tfidf_columns(postings.select("job_id", *widths), vocabulary, widths, flatten=False)
    return flatten_blocks(distinct_postings(weighted, [f"{f}_tfidf" for f in widths]), widths)


def idf_weight(n_rows: int, df: int) -> float:
    """The smoothed IDF used for every vocabulary term."""
    return math.log((1 + n_rows) / (1 + df)) + 1


def term_label_frequency(postings: DataFrame, fields: list[str] = TFIDF_FIELDS) -> DataFrame:
    """(field, term, df_genuine, df_fake, fake_share) over reviewed postings."""
    rows = distinct_postings(postings, list(fields) + [LABEL_SOURCE],
                             F.col(LABEL_SOURCE).isin(0, 1))
    flag = F.col(LABEL_SOURCE)
    out = count_terms(rows, fields, [LABEL_SOURCE]).groupBy("field", "term").agg(
        F.count(F.when(flag == 0, 1)).alias("df_genuine"),
        F.count(F.when(flag == 1, 1)).alias("df_fake"))
    return out.withColumn("fake_share",
                          F.col("df_fake") / (F.col("df_fake") + F.col("df_genuine")))


def approx_top_terms(postings: DataFrame, k: int = 100, fields: list[str] = TFIDF_FIELDS,
                     max_error: float = 2e-5) -> DataFrame:
    """(field, rank, term, approx_total): the k most frequent terms per field.

    A frequent-items sketch over all postings proposes candidates, and only these are
    counted exactly. The sketch misjudges a term by at most ``max_error`` of all
    occurrences in the field, and its size follows from that. So a term can only be
    missed if it is about that rare, far below the top k of any real text.
    """
    fields = list(fields)
    tracked = 1 << math.ceil(math.log2(max(10 * k, 1 / (0.75 * max_error))))
    rows = field_terms(postings, fields)
    sketch = F.expr(f"approx_top_k(term, {5 * k}, {tracked})")
    cand = (rows.groupBy("field").agg(sketch.alias("top"))
            .select("field", F.explode("top.item").alias("term")))  # at most 5 k per field
    counted = (rows.join(F.broadcast(cand), ["field", "term"])
               .groupBy("field", "term").agg(F.count(F.lit(1)).alias("approx_total")))
    rank = F.row_number().over(Window.partitionBy("field").orderBy(F.desc("approx_total"),
                                                                  F.asc("term")))
    return (counted.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("field", "rank", "term", "approx_total"))
