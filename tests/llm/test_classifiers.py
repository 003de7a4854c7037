"""Tests for the quality, language and toxicity models: held-out accuracy, training algorithms and edge cases."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tablerefinery.errors import InputError
from tablerefinery.llm import ftrl, jobs
from tablerefinery.llm.arrays import sigmoid
from tablerefinery.llm.boosting import fit_boosted_trees
from tablerefinery.llm.corpus import MAX_CLASSES, sample_rows, sample_texts
from tablerefinery.llm.language import fit_language_model, identify_language
from tablerefinery.llm.positive_unlabelled import risk_gradient
from tablerefinery.llm.quality import fit_quality_model, quality_score, text_statistics
from tablerefinery.llm.toxicity import (
    estimate_class_prior,
    fit_toxicity_model,
    toxicity_score,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import create_dataframe

JOBS = [
    (jobs.quality_scores, 3, 1),
    (jobs.document_languages, 4, 2),
    (jobs.toxicity_scores, 4, 2),
]


def held_out_with_truth(spark, samples, job, table_name):
    ground_truth = pq.read_table(
        samples / "sf0.1" / f"{table_name}.parquet"
    ).to_pandas()
    return (
        job(spark, str(samples / "sf0.1"))
        .toArrow()
        .to_pandas()
        .merge(ground_truth, on="doc_id")
        .query("held_out")
    )


def collect_scores(df, score_col):
    return [
        value
        for _, value in sorted(
            collect_tuples(df.select("doc_id", score_col)), key=lambda row: row[0] or 0
        )
    ]


def test_quality_model_is_accurate_on_held_out_documents(spark, samples):
    predictions = held_out_with_truth(spark, samples, jobs.quality_scores, "labels")
    assert (predictions.predicted == predictions.quality).groupby(
        predictions.quality
    ).mean().min() > 0.97


def test_language_model_is_accurate_and_calibrated_on_held_out_documents(
    spark, samples
):
    predictions = held_out_with_truth(
        spark, samples, jobs.document_languages, "documents"
    )
    is_correct = predictions.lang_pred == predictions.lang
    assert is_correct.groupby(predictions.lang).mean().min() > 0.98
    assert abs(predictions.score.mean() - is_correct.mean()) < 0.01


def test_toxicity_model_is_accurate_on_held_out_documents(spark, samples):
    predictions = held_out_with_truth(spark, samples, jobs.toxicity_scores, "labels")
    false_positive_rate, recall = predictions.groupby("toxic").predicted.mean()
    assert recall > 0.9 and false_positive_rate < 0.015


@pytest.mark.parametrize(("job", "folds", "fold"), JOBS)
def test_held_out_labels_and_sources_do_not_leak_into_results(
    spark, sample_dir, tmp_path, job, folds, fold
):
    for name, overrides in (
        ("labels", {"quality": 0, "toxic": 1}),
        ("documents", {"lang": "xx", "source": "other"}),
    ):
        table = pq.read_table(f"{sample_dir}/{name}.parquet").to_pandas()
        held_out = table.doc_id.map(
            lambda doc_id: crc32(str(doc_id).encode()) % folds == fold
        )
        table.loc[held_out, list(overrides)] = list(overrides.values())
        table.sample(frac=1, random_state=1).to_parquet(
            tmp_path / f"{name}.parquet", index=False
        )

    baseline = job(spark, sample_dir).toArrow()

    assert_same_rows(job(spark, str(tmp_path)), baseline)
    assert_same_rows(
        baseline.select(["doc_id", "held_out"]),
        zip(table.doc_id.tolist(), held_out.tolist()),
    )


@pytest.mark.parametrize("job", [job for job, *_ in JOBS])
def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path, job):
    for name in ("labels", "documents"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert collect_tuples(job(spark, str(tmp_path))) == []


def test_boosted_trees_learn_feature_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(int)
    forest = fit_boosted_trees(features[:2000], labels[:2000])

    def traverse(row, tree, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        return traverse(
            row,
            tree,
            2 * node
            + 1
            + int(row[forest.features[tree, node]] > forest.thresholds[tree, node]),
        )

    assert (
        (forest.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.97
    logits = [
        forest.base + sum(traverse(row, tree) for tree in range(len(forest.leaves)))
        for row in features[:20]
    ]
    assert forest.probabilities(features[:20]) == pytest.approx(
        sigmoid(np.array(logits))
    )


def test_computes_statistics_for_short_text():
    statistics = text_statistics(pa.array([None, "Éa b.\nÉa b.\n\n12 $", "b."]))
    expected = {
        "characters": 17,
        "words": 6,
        "lines": 3,
        "upper_case_share": 1 / 3,
        "digit_share": 2 / 17,
    }
    expected |= {
        "letterless_word_share": 1 / 3,
        "finished_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    expected |= {
        "repeated_word_share": 1 / 3,
        "repeated_triple_share": 0,
        "mean_word_length": 11 / 6,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert all(values[0] == 0 for values in statistics.values())


def test_quality_model_handles_edge_cases_and_does_not_truncate_long_text(spark):
    good_texts, bad_texts = (
        [separator.join(generate_words(seed, 10 + seed)) for seed in range(40)]
        for separator in (" ", " $$$ ")
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(80)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    labels = with_clashing_columns(
        create_dataframe(spark, "doc_id bigint, quality int", labels)
    )
    model = fit_quality_model(
        with_clashing_columns(make_documents(spark, good_texts + bad_texts)), labels
    )

    texts = [good_texts[9], " ".join(good_texts) + " $$$ x" * 500_000, *EDGE_CASE_TEXTS]
    scores = collect_scores(
        make_documents(spark, texts), quality_score(col("text"), model)
    )
    assert (
        scores[0] > 0.9 > 0.1 > scores[1]
        and scores[2] == scores[3]
        and all(0 <= score <= 1 for score in scores)
    )
    df = make_edge_case_rows(spark, "a", "b")
    assert (
        collect_scores(
            df, quality_score(col("text"), fit_quality_model(df, labels.limit(0)))
        )
        == [0.5] * 6
    )


def test_language_model_handles_edge_cases_and_does_not_truncate_long_text(spark):
    latin = " ".join(generate_words(1, 200))
    greek = "η γρήγορη αλεπού τρέχει στο δάσος "
    documents = [
        (1, latin, "la"),
        (1, latin, "la"),
        (2, greek, "el"),
        (3, None, "xx"),
        (4, "abc", None),
        (None, "d", "yy"),
    ]
    documents = with_clashing_columns(
        create_dataframe(spark, "doc_id bigint, text string, lang string", documents)
    )
    model = fit_language_model(documents)

    texts = [
        None,
        "",
        "12 … ́!",
        "ΑΛΕΠΟΎ",
        latin[:60],
        latin + greek * 30_000,
        *EDGE_CASE_TEXTS[3:],
    ]
    predictions = collect_scores(
        make_documents(spark, texts), identify_language(col("text"), model)
    )
    assert (
        model.languages == ("el", "la")
        and predictions[:3] == [{"lang": "und", "score": 0}] * 3
    )
    assert [row["lang"] for row in predictions[3:6]] == ["el", "la", "el"]
    assert all(0.5 <= row["score"] <= 1 for row in predictions[3:])
    untrained_col = identify_language(
        col("text"), fit_language_model(documents.limit(0))
    )
    assert collect_scores(documents, untrained_col) == [{"lang": "und", "score": 0}] * 6


def test_l1_penalty_zeroes_noise_weights_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    labels = rng.integers(3, size=3000)
    column_indices = np.column_stack([labels, rng.integers(3, 1000, size=3000)]).ravel()
    features = ftrl.SparseRows(
        column_indices, np.ones(6000, np.float32), np.arange(0, 6001, 2)
    )
    weights = ftrl.fit_weights(features, labels, (3, 1000), ftrl.FtrlParams(l1=2.0))
    assert (
        ftrl.compute_logits(features, weights).argmax(axis=1) == labels
    ).all() and not weights[:, 3:].any()

    logits = 2 * rng.normal(size=(5000, 3))
    sampled_labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert ftrl.fit_temperature(4 * logits, sampled_labels) == pytest.approx(4, rel=0.1)


def test_toxicity_model_learns_from_few_positives_and_no_labelled_negatives(spark):
    # "zorblak" is an insult made up for the test.
    rng = Random(1)
    texts = [generate_words(seed, 60) for seed in range(400)]
    for words in texts[:80]:
        words[5:8] = [f"zorblak{rng.choice(['', 'er', 'ish'])}"] * 3
    df = with_clashing_columns(make_documents(spark, map(" ".join, texts)))
    positives_df = create_dataframe(
        spark, "doc_id bigint", zip([*range(25), 0, None, 9999])
    )
    score_col = toxicity_score(
        col("text"), fit_toxicity_model(df, positives_df, prior=0.2)
    )

    assert [value >= 0.3 for value in collect_scores(df, score_col)] == [True] * 80 + [
        False
    ] * 320
    long_text = " ".join(generate_words(999, 100_000))
    scores = collect_scores(
        make_documents(
            spark, [long_text + " ZORBLAKS!" * 50, long_text, *EDGE_CASE_TEXTS]
        ),
        score_col,
    )
    assert 1 >= scores[0] > 0.3 > max(scores[1:]) >= 0 and scores[2] == scores[3]


def test_toxicity_model_ignores_benign_words_in_heavily_duplicated_toxic_text(spark):
    # "zorblak" is an insult made up for the test.
    texts = [
        generate_words(seed, 60) + ["zorblak"] * 3 * (seed < 40) for seed in range(400)
    ]
    texts += [
        generate_words(777, 300) + ["zorblak"] * 3 + [f"copy{i}"] for i in range(200)
    ]
    positives_df = create_dataframe(
        spark, "doc_id bigint", zip([*range(20), *range(400, 500)])
    )
    score_col = toxicity_score(
        col("text"),
        fit_toxicity_model(
            make_documents(spark, map(" ".join, texts)), positives_df, 0.4
        ),
    )

    benign_score, toxic_score = collect_scores(
        make_documents(spark, map(" ".join, [generate_words(777, 300), texts[30]])),
        score_col,
    )
    assert benign_score < 0.3 < toxic_score


def test_toxicity_score_is_zero_without_positive_examples(spark):
    df = make_edge_case_rows(spark, "a", "b")
    assert (
        collect_scores(
            df, toxicity_score(col("text"), fit_toxicity_model(df, df.limit(0), 0.1))
        )
        == [0] * 6
    )
    assert (
        max(
            collect_scores(
                df, toxicity_score(col("text"), fit_toxicity_model(df, df, 0.1))
            )
        )
        < 0.3
    )
    assert (
        estimate_class_prior(
            create_dataframe(spark, "toxic int", zip([1, 0, 0, 0, None]))
        )
        == 0.3
    )


@pytest.mark.parametrize(
    "unlabelled_logit", [0.0, -6.0], ids=["plain risk", "negative estimate"]
)
def test_non_negative_risk_gradient_matches_finite_differences(unlabelled_logit):
    logits = np.array([2.0, 3.0, unlabelled_logit, unlabelled_logit - 1])
    is_positive = np.arange(4) < 2

    def objective(logits):
        negative_class_risk = (
            sigmoid(logits[2:]).mean() - 0.2 * sigmoid(logits[:2]).mean()
        )
        return (
            -negative_class_risk
            if negative_class_risk < 0
            else negative_class_risk + 0.2 * np.logaddexp(0, -logits[:2]).mean()
        )

    numerical_gradient = [
        (objective(logits + step) - objective(logits - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert risk_gradient(logits, is_positive, 0.2) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('x', 100) AS text", "int(id < 20) AS label"
    )

    assert (
        sorted(collect_tuples(sample_texts(df, 100, 10**6).select("label")))
        == [(0,)] * 50 + [(1,)] * 20
    )
    assert_same_rows(
        sample_texts(df, 100, 2000), sample_texts(df.repartition(7), 100, 2000)
    )
    assert (
        sample_texts(df, 100, 2000).count() == 20
        and sample_rows(df, "doc_id", 77).count() == 77
    )
    with pytest.raises(InputError, match=str(MAX_CLASSES)):
        sample_texts(df.withColumn("label", col("doc_id")), 100, 2000)
