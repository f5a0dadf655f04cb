"""Language identification by cross-entropy, using one character n-gram model per language.

Spark counts the n-grams of all labelled texts, and the models are fitted without pruning. Each text
is assigned the language with the lowest cross-entropy in bits per character, and is rejected if
that is still far above the language's baseline. The rejection threshold is calibrated on a 10%
holdout of the labelled texts, scored by models trained without them.

Small models are broadcast to avoid shuffling the texts. Larger models are stored in tables, and
each block of texts is joined to the costs of its n-grams. Both strategies give the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import group_sums, run_bounds
from tallydock.llm.kneser_ney import CharacterModel, iter_ngram_blocks
from tallydock.llm.model_tables import ModelTables
from tallydock.llm.tasks import (
    Columns,
    map_partitions,
    iter_text_slices,
    temp_column_name,
    with_text_fields,
)
from tallydock.llm.workers import working_on
from tallydock.sources.folders import Workspace

UNDETERMINED = "und"

_MAX_LANGUAGES = 1024
_CALIBRATION_INTERVAL = 10
_SLICE_BYTES = 2 << 20
_COUNT_BATCH_SIZE = 1 << 20
_COST_BATCH_SIZE = 1 << 23

# Length in characters at which sampling noise equals the content-driven variation of long texts.
_SHORT_TEXT_LENGTH = 100

_RESULT_SCHEMA = "lang_pred string, score double, cross_entropy double, excess double, rejected boolean"

# Maps n-grams to their quantized costs in bits, with one array per language.
_CostFunction = Callable[[np.ndarray], Iterable[np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language models and baseline cross-entropies (``usual``), with a rejection tolerance.

    The models are stored either in memory (``models``) or in ``tables``.
    """

    languages: list[str]
    models: list[CharacterModel]
    usual: np.ndarray
    tolerance: float
    tables: ModelTables | None = None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each document's language from ``text`` alone, adding these columns:

        - ``lang_pred``: the language with the lowest ``cross_entropy``, with ties broken by name;
        - ``score``: confidence relative to the other languages, from 0 to 1;
        - ``excess``: bits per character above the baseline, scaled down for short texts;
        - ``rejected``: whether the excess is above the tolerance, suggesting an unknown language.

        Null texts and texts without letters are labelled ``und``, score 0 and are rejected. If the
        model has no languages, other texts are also ``und`` but are not rejected. All rows are
        returned, and existing columns are preserved unless they share a name with an added one.
        """
        if self.tables:
            return self._identify_by_join(docs)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def classify_batch(texts: pa.Array, has_letter: pa.Array) -> Columns:
            model = broadcast_model.value
            return model._judge(
                texts, has_letter.to_numpy(zero_copy_only=False), model._costs
            )

        return with_text_fields(
            docs,
            classify_batch,
            _RESULT_SCHEMA,
            _has_letter(),
            slice_bytes=_SLICE_BYTES,
        )

    def remove_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`identify` rejects, preserving the input columns."""
        predictions = self.identify(docs.select("text", F.struct("*").alias("row")))
        return predictions.filter(~F.col("rejected")).select("row.*")

    def _identify_by_join(self, docs: DataFrame) -> DataFrame:
        key_col = temp_column_name()
        block_col = temp_column_name()
        step_id = temp_column_name()
        result_cols = [field.split()[0] for field in _RESULT_SCHEMA.split(",")]
        model = replace(self, tables=None)

        def classify_block(texts: pa.Table, costs: pa.Table) -> pa.Table:
            with working_on(step_id):
                has_letter = texts["lettered"].to_numpy()
                results = model._judge(
                    texts["text"].combine_chunks(), has_letter, _make_cost_lookup(costs)
                )
                return pa.table([texts[key_col], *results], [key_col, *result_cols])

        block_bytes = min(_SLICE_BYTES, _COST_BATCH_SIZE // len(self.languages))
        with Workspace(docs.sparkSession, "languages") as workspace:
            keyed_docs = workspace.keep(
                _add_key_and_block(docs, key_col, block_col, block_bytes)
            )
            texts = keyed_docs.select(
                key_col, block_col, F.col("text").cast("string"), _has_letter()
            )
            texts = texts.toDF(key_col, "block", "text", "lettered")
            ngrams = map_partitions(
                texts.select("block", "text"),
                _extract_block_ngrams,
                "block long, gram long",
            )
            ngrams = workspace.hold(ngrams)
            costs = ngrams.join(
                _build_cost_table(self.tables, ngrams, workspace), "gram"
            )
            blocks = texts.groupBy("block").cogroup(costs.groupBy("block"))
            predictions = workspace.keep(
                blocks.applyInArrow(classify_block, f"{key_col} long, {_RESULT_SCHEMA}")
            )
        return (
            keyed_docs.drop(block_col, *result_cols)
            .join(predictions, key_col)
            .drop(key_col)
        )

    def _costs(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        return (_quantize_bits(model.bits(ngrams)) for model in self.models)

    def _judge(
        self, texts: pa.Array, has_letter: np.ndarray, cost_fn: _CostFunction
    ) -> Columns:
        if not self.languages:
            nulls = pa.nulls(len(texts), pa.float64())
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                nulls,
                nulls,
                ~has_letter,
            )
        entropies, lengths = self._cross_entropies(texts, cost_fn)
        best_indices = entropies.argmin(axis=0)
        min_entropies = entropies.min(axis=0)
        # Characters are strongly correlated, so use sqrt(length) as the effective sample size.
        scores = 1 / np.exp2((min_entropies - entropies) * np.sqrt(lengths)).sum(axis=0)
        excess = (min_entropies - self.usual[best_indices]) / np.sqrt(
            1 + _SHORT_TEXT_LENGTH / lengths
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return (
            labels.take(np.where(has_letter, best_indices, len(self.languages))),
            scores * has_letter,
            pa.array(min_entropies, mask=~has_letter),
            pa.array(excess, mask=~has_letter),
            ~has_letter | (excess > self.tolerance),
        )

    def _cross_entropies(
        self, texts: pa.Array, cost_fn: _CostFunction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each (language, text) pair, and each text's length."""
        totals = np.zeros((len(self.languages), len(texts)))
        lengths = np.zeros(len(texts))
        for ngrams, bounds in iter_ngram_blocks(texts):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(int)
            for total, bits in zip(totals, cost_fn(distinct_ngrams)):
                total += group_sums(bits[indices], bounds)
            lengths += np.diff(bounds)
        lengths = np.maximum(lengths, 1)
        return totals / lengths, lengths


def fit_language_model(
    labelled: DataFrame,
    false_rejection_rate: float = 0.001,
    min_tolerance: float = 2.0,
    max_grams: int = 1_000_000,
) -> LanguageModel:
    """Fit a model for each language in ``labelled`` (``text, lang``) using all of its texts.

    The tolerance is set to reject ``false_rejection_rate`` of the holdout texts. The lower bound of
    ``min_tolerance`` bits per character applies only when there are too few distinct holdout texts
    to estimate that rate, i.e. fewer than ``0.5 / false_rejection_rate``.

    Models with up to ``max_grams`` n-grams in total are held in memory. Larger ones are stored in
    tables that persist until the application ends; results are the same either way. Rows with a
    null text or language are ignored, and duplicate rows count once per occurrence.
    """
    texts = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    texts = texts.toDF("text", "lang").dropna()
    # Split by content hash so duplicates cannot leak between the training and holdout sets.
    texts = texts.withColumn("aside", F.xxhash64("text") % _CALIBRATION_INTERVAL == 0)
    with Workspace(labelled.sparkSession, "languages") as workspace:
        counts = workspace.hold(_aggregate_ngram_counts(texts))
        languages = _collect_languages(counts)
        if counts.count() <= max_grams:
            model, calibration_model = _fit_in_memory(counts.toArrow(), languages)
        else:
            model, calibration_model = _fit_in_tables(counts, languages, workspace)
        tolerance, num_distinct = _compute_excess_threshold(
            calibration_model.identify(texts.filter("aside")), false_rejection_rate
        )
    # About 1 in n new texts exceeds the maximum of n samples, here over twice the target rate.
    if num_distinct * false_rejection_rate < 0.5:
        tolerance = max(min_tolerance, tolerance)
    return replace(model, tolerance=tolerance)


def _collect_languages(counts: DataFrame) -> list[str]:
    languages = counts.select("lang").distinct()
    if (num_languages := languages.count()) > _MAX_LANGUAGES:
        raise ValueError(
            f"{num_languages} different languages are more than {_MAX_LANGUAGES}"
        )
    return sorted(languages.toArrow()["lang"].to_pylist())


def _fit_in_memory(
    counts: pa.Table, languages: list[str]
) -> tuple[LanguageModel, LanguageModel]:
    """Fit a full model on all texts and a calibration model that excludes the holdout set."""
    full_models, train_models, baselines = [], [], []
    for language in languages:
        lang_counts = counts.filter(pc.field("lang") == language).sort_by("gram")
        ngrams = lang_counts["gram"].to_numpy().view(np.uint64)
        total = lang_counts["total"].to_numpy()
        holdout = lang_counts["aside"].to_numpy()
        full_models.append(CharacterModel(ngrams, total))
        # A language with texts in only one split is evaluated on its own training data.
        in_train = total > holdout
        train_model = (
            CharacterModel(ngrams[in_train], (total - holdout)[in_train])
            if in_train.any()
            else full_models[-1]
        )
        train_models.append(train_model)
        bits = _quantize_bits(train_model.bits(ngrams))
        baselines.append(np.average(bits, weights=holdout if holdout.any() else total))
    train_model = LanguageModel(languages, train_models, np.array(baselines), np.inf)
    return replace(train_model, models=full_models), train_model


def _fit_in_tables(
    counts: DataFrame, languages: list[str], workspace: Workspace
) -> tuple[LanguageModel, LanguageModel]:
    """Fit the full and calibration models without collecting n-grams to the driver.

    The calibration model is only valid until the workspace closes.
    """
    total, holdout = F.col("total"), F.col("aside")
    lang_splits = counts.groupBy("lang").agg(
        (F.array_position(F.lit(languages), F.col("lang")) - 1)
        .cast("int")
        .alias("model"),
        F.bool_or(total > holdout).alias("any_seen"),
        F.bool_or(holdout > 0).alias("any_aside"),
    )
    counts = counts.join(F.broadcast(lang_splits), "lang").select(
        "model",
        "gram",
        "total",
        F.when(F.col("any_seen"), total - holdout).otherwise(total).alias("seen"),
        F.when(F.col("any_aside"), holdout).otherwise(total).alias("measured"),
    )
    full_counts, train_counts, eval_counts = (
        counts.select("model", "gram", F.col(name).alias("n")).filter("n > 0")
        for name in ("total", "seen", "measured")
    )
    full_tables = ModelTables.estimate(full_counts, len(languages), workspace.keep)
    train_tables = ModelTables.estimate(train_counts, len(languages), workspace.hold)
    costs = eval_counts.join(
        _build_cost_table(train_tables, eval_counts, workspace), "gram"
    )
    mean_costs = costs.groupBy("model").agg(
        F.expr("sum(double(bits[model]) * n) / sum(n) AS usual")
    )
    baselines = mean_costs.toArrow().sort_by("model")["usual"].to_numpy()
    train_model = LanguageModel(languages, [], baselines, np.inf, train_tables)
    return replace(train_model, tables=full_tables), train_model


def _aggregate_ngram_counts(texts: DataFrame) -> DataFrame:
    """Count each ``lang, gram`` pair overall (``total``) and in the holdout set (``aside``)."""
    partial_counts = map_partitions(
        texts, _count_partition_ngrams, "lang string, gram long, total long, aside long"
    )
    sums = (F.sum(name).alias(name) for name in ("total", "aside"))
    return partial_counts.groupBy("lang", "gram").agg(*sums)


def _count_partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for counts in _count_language_ngrams(
                batch.filter(pc.equal(batch["lang"], language))
            ):
                sums = counts.group_by("gram", use_threads=False).aggregate(
                    [("total", "sum"), ("aside", "sum")]
                )
                values = (
                    sums[name].to_numpy() for name in ("gram", "total_sum", "aside_sum")
                )
                yield pa.repeat(language, sums.num_rows), *values


def _count_language_ngrams(texts: pa.RecordBatch) -> Iterator[pa.Table]:
    """Yield per-block n-gram counts, buffered into tables of bounded size."""
    buffer = []
    for is_holdout in (False, True):
        for batch in iter_text_slices(
            [texts.filter(pc.equal(texts["aside"], is_holdout))], _SLICE_BYTES
        ):
            for ngrams, _ in iter_ngram_blocks(batch["text"]):
                distinct_ngrams, counts = np.unique(
                    ngrams.view(np.int64), return_counts=True
                )
                buffer.append(
                    pa.table(
                        {
                            "gram": distinct_ngrams,
                            "total": counts,
                            "aside": counts * is_holdout,
                        }
                    )
                )
                if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
                    yield pa.concat_tables(buffer)
                    buffer = []
    if buffer:
        yield pa.concat_tables(buffer)


def _has_letter() -> Column:
    return F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))


def _quantize_bits(bits: np.ndarray) -> np.ndarray:
    # Multiples of a power of two sum exactly, regardless of order or block boundaries.
    return np.round(bits * 4096) / 4096


def _add_key_and_block(
    docs: DataFrame, key: str, block: str, block_bytes: int
) -> DataFrame:
    """Add a unique row ``key`` and a ``block`` id for every ~``block_bytes`` of adjacent texts."""

    def assign_block_id(texts: pa.Array, keys: pa.Array) -> Columns:
        return [pa.repeat(keys[0], len(keys))]

    keyed_docs = docs.withColumn(key, F.monotonically_increasing_id())
    return with_text_fields(
        keyed_docs,
        assign_block_id,
        f"{block} long",
        F.col(key),
        slice_bytes=block_bytes,
    )


def _extract_block_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield ``block, gram`` for every n-gram in each block. The output may contain duplicates."""
    for batch in batches:
        for start, end in pairwise(run_bounds(batch["block"].to_numpy()).tolist()):
            for ngrams, _ in iter_ngram_blocks(batch["text"][start:end]):
                distinct_ngrams = pc.unique(ngrams.view(np.int64))
                yield pa.repeat(
                    batch["block"][start], len(distinct_ngrams)
                ), distinct_ngrams


def _build_cost_table(
    tables: ModelTables, ngrams: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each distinct ``gram`` in ``ngrams`` with its quantized cost in ``bits`` per language."""

    def convert_to_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            bits = _quantize_bits(-np.log2(batch["probabilities"].flatten().to_numpy()))
            yield batch["gram"], list(
                bits.astype(np.float32).reshape(batch.num_rows, -1)
            )

    probabilities = tables.probabilities(
        workspace.hold(ngrams.select("gram").distinct())
    )
    return workspace.hold(
        map_partitions(probabilities, convert_to_bits, "gram long, bits array<float>")
    )


def _make_cost_lookup(costs: pa.Table) -> _CostFunction:
    """Build a cost function backed by ``costs``, which must contain every queried n-gram."""
    vocabulary = costs["gram"].combine_chunks()
    bits = pc.list_flatten(costs["bits"]).to_numpy()

    def look_up_costs(ngrams: np.ndarray) -> Iterable[np.ndarray]:
        if not len(ngrams):
            return ()
        indices = pc.index_in(ngrams.view(np.int64), vocabulary).to_numpy()
        return (
            lang_bits[indices].astype(float)
            for lang_bits in bits.reshape(len(vocabulary), -1).T
        )

    return look_up_costs


def _compute_excess_threshold(
    predictions: DataFrame, rejection_rate: float
) -> tuple[float, int]:
    """Return the ``1 - rejection_rate`` quantile of ``excess``, rounded up to 1/16 of a bit.

    Also returns the number of distinct excess values, a sample size that counts duplicates once.
    """
    histogram = predictions.groupBy(
        (F.ceil(16 * F.col("excess")) / 16).alias("step")
    ).agg(F.count("*").alias("count"), F.count_distinct("excess").alias("different"))
    quantile = F.percentile("step", 1 - rejection_rate, F.col("count"))
    threshold, num_distinct = histogram.agg(quantile, F.sum("different")).first()
    return threshold or 0.0, num_distinct or 0
