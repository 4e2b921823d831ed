"""Feature preparation: frequency indexes, vocabularies, term counts,
imputation, one-hot encoding and vector assembly.

Fitted state (label lists, vocabularies, means, widths) is small and becomes a
standard ``pyspark.ml`` model, so it can be saved in a ``PipelineModel`` and
applied to other tables.  The data work that produces it runs as Spark
aggregations; only the fitted lists reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.feature import (
    CountVectorizerModel,
    Imputer,
    OneHotEncoder,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasHandleInvalid, HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequency_index(df: DataFrame, col: str, count_name: str = "count", index_name: str = "index") -> DataFrame:
    """Distinct non-NULL values of ``col`` numbered from 0.0 by falling count,
    ties by value ascending (code-point order).

    Returns one row per value: ``col``, ``count_name``, ``index_name``.  The
    table has one row per category, so ranking it in one window is cheap.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    order = Window.orderBy(F.desc(count_name), F.asc(col))
    return counts.withColumn(index_name, (F.row_number().over(order) - 1).cast("double"))


def indexer_from_table(
    index_table: DataFrame, value_col: str, index_col: str, input_col: str, output_col: str,
    handle_invalid: str = "error",
) -> StringIndexerModel:
    """A ``StringIndexerModel`` whose label order is that of ``index_table``."""
    labels = [r[value_col] for r in index_table.orderBy(index_col).select(value_col).collect()]
    if not labels:
        raise ValueError(f"no values to index in {value_col}")
    return StringIndexerModel.from_labels(
        labels, inputCol=input_col, outputCol=output_col, handleInvalid=handle_invalid
    )


def term_counts(docs: DataFrame, doc_col: str, tokens_col: str) -> DataFrame:
    """One row per (document, term) with the term's count in the document, from one row per document.

    Terms are counted within the row, as runs of its sorted tokens, so no task holds
    the pairs of many documents.
    """
    runs = docs.select(doc_col, F.array_sort(tokens_col).alias("_sorted"))
    first = F.transform("_sorted", lambda t, i: F.when((i == 0) | ~t.eqNullSafe(F.get("_sorted", i - 1)), i))
    runs = runs.select(doc_col, "_sorted", F.array_compact(first).alias("_starts"))
    count = lambda at, i: F.coalesce(F.get("_starts", i + 1), F.size("_sorted")) - at
    counted = F.transform("_starts", lambda at, i: F.struct(F.get("_sorted", at).alias("term"), count(at, i).cast("long").alias("count")))
    return runs.select(doc_col, F.inline(counted))


def fit_vocabulary(
    doc_terms: DataFrame, min_df: int = 5, size: int = 10000
) -> DataFrame:
    """Vocabulary from per-document term counts.

    Terms must occur in at least ``min_df`` documents; they are ranked by total
    count descending, ties by term ascending, and the first ``size`` are kept.
    The ranking is a top-k: each task keeps its best ``size`` terms and only
    those are merged, so the final step sees at most ``size`` rows per task.
    Returns ``term, term_index, doc_freq, total_count``.
    """
    return _top_terms(
        doc_terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("count").alias("total_count")),
        min_df, size,
    )


def vocabulary_of_tokens(docs: DataFrame, tokens_col: str, min_df: int = 5, size: int = 10000) -> DataFrame:
    """``fit_vocabulary`` of a column of token arrays, one row per document.

    Tokens and each document's distinct terms are counted side by side, so terms are
    combined before the one shuffle and no document-term pair crosses it.
    """
    marked = lambda tokens, total: F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(total).alias("total")))
    both = docs.select(F.explode(F.concat(marked(F.col(tokens_col), 1), marked(F.array_distinct(tokens_col), 0))).alias("t"))
    stats = both.groupBy("t.term").agg(F.sum(1 - F.col("t.total")).alias("doc_freq"), F.sum("t.total").alias("total_count"))
    return _top_terms(stats, min_df, size)


def _top_terms(stats: DataFrame, min_df: int, size: int) -> DataFrame:
    top = (
        stats.filter(F.col("doc_freq") >= min_df)
        .orderBy(F.desc("total_count"), F.asc("term"))
        .limit(size)
    )
    order = Window.orderBy(F.desc("total_count"), F.asc("term"))
    return top.select(
        "term",
        (F.row_number().over(order) - 1).cast("int").alias("term_index"),
        F.col("doc_freq").cast("long"),
        F.col("total_count").cast("long"),
    )


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    return [r["term"] for r in vocabulary.orderBy("term_index").select("term").collect()]


def count_vectorizer(terms: Sequence[str], input_col: str, output_col: str) -> CountVectorizerModel:
    if not terms:
        raise ValueError("empty vocabulary")
    return CountVectorizerModel.from_vocabulary(list(terms), inputCol=input_col, outputCol=output_col)


def count_entries(doc_terms: DataFrame, vocabulary: DataFrame, doc_col: str) -> DataFrame:
    """Sparse term-count entries ``(doc, term_index, count)`` over a vocabulary.

    The vocabulary has at most its fitted size (10,000 terms by default), a
    bound known before the join, so it is broadcast.
    """
    return doc_terms.join(F.broadcast(vocabulary.select("term", "term_index")), "term").select(
        doc_col, "term_index", F.col("count").cast("long").alias("count")
    )


def fit_mean_imputer(df: DataFrame, input_col: str, output_col: str):
    """Mean imputer over values neither NULL nor NaN; the input is read as double,
    so an integer column's mean is not truncated."""
    data = df.withColumn(input_col, F.col(input_col).cast("double"))
    model = Imputer(strategy="mean", inputCols=[input_col], outputCols=[output_col]).fit(data)
    return model


def fit_one_hot(df: DataFrame, input_col: str, output_col: str):
    """Full-width indicator encoder (width = largest value + 1, last slot kept)."""
    data = df.withColumn(input_col, F.col(input_col).cast("double"))
    return OneHotEncoder(inputCols=[input_col], outputCols=[output_col], dropLast=False).fit(data)


def assembler(input_cols: Sequence[str], output_col: str = "features") -> VectorAssembler:
    """Packs numeric columns into one vector in list order; NULL or NaN is an error."""
    return VectorAssembler(inputCols=list(input_cols), outputCol=output_col, handleInvalid="error")


class StableVocabulary(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Bag-of-words vocabulary estimator for a ``Pipeline``.

    Like ``CountVectorizer`` (terms in at least ``minDF`` documents, the
    ``vocabSize`` with the highest total count), but ties are broken by term
    so the vocabulary does not change with partitioning.  Fitting returns a
    standard ``CountVectorizerModel``.
    """

    minDF = Param(Params._dummy(), "minDF", "minimum number of documents a term must occur in",
                  typeConverter=TypeConverters.toInt)
    vocabSize = Param(Params._dummy(), "vocabSize", "maximum vocabulary size", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, minDF=5, vocabSize=10000):
        super().__init__()
        self._setDefault(minDF=5, vocabSize=10000)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        vocab = vocabulary_of_tokens(dataset, self.getInputCol(), self.getOrDefault(self.minDF),
                                     self.getOrDefault(self.vocabSize))
        return count_vectorizer(vocabulary_list(vocab), self.getInputCol(), self.getOutputCol())


class FrequencyIndexer(Estimator, HasInputCol, HasOutputCol, HasHandleInvalid, DefaultParamsReadable,
                       DefaultParamsWritable):
    """String indexer estimator for a ``Pipeline``: values numbered from 0 by
    falling count, ties by value.  Fitting returns a ``StringIndexerModel``."""

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, handleInvalid="error"):
        super().__init__()
        self._setDefault(handleInvalid="error")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> StringIndexerModel:
        table = frequency_index(dataset, self.getInputCol(), "_n", "_i")
        return indexer_from_table(table, self.getInputCol(), "_i", self.getInputCol(), self.getOutputCol(),
                                  handle_invalid=self.getOrDefault(self.handleInvalid))
