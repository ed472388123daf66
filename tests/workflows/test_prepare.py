import json
import re

import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from tablewright.models.boosted import Boosting, fit_boosted
from tablewright.operators import encode
from tablewright.operators.gaussian_fill import fit_gaussian_fill
from tablewright.operators.impute import fit_fill
from tablewright.operators.reshape import fit_power_transform
from tablewright.plans.compiling import METHOD_LIMIT_KEY
from tablewright.settings import Settings
from tablewright.sources import csv_files
from tablewright.sources.stages import find_variants, read_variant
from tablewright.steps import StepEstimator
from tablewright.workflows import prepare as workflow
from tablewright.workflows.prepare import apply_saved_step, prepare
from tablewright.workflows.search import score_variants
from tests.helpers import to_pandas, explain_plan, rows, values


@pytest.fixture
def raw(spark):
    return spark.range(60).selectExpr(
        "id",
        "IF(id % 3 = 0, 'no', IF(id % 20 = 1, NULL, 'yes')) AS `the.class`",
        "IF(id % 7 = 0, NULL, IF(id % 11 = 0, -999, id * 3 + 100 * sign(id % 3))) AS `a size`",
        "INT(nullif(id, 5)) AS count",
        "IF(id < 12, id, NULL) AS sparse",
        "element_at(array('red', 'Red', 'blue', NULL), INT(id % 4) + 1) AS colour",
    )


@pytest.mark.parametrize(
    "options, message",
    [
        ({"target": "a, b"}, "exactly one target"),
        ({"target": None}, "exactly one target"),
        ({"strategies": "mean,mode"}, "unknown imputation strategy"),
        ({"strategies": []}, "at least one strategy"),
        ({"binning": "kmeans"}, "unknown binning"),
        ({"scaling": "robust"}, "unknown scaling"),
        ({"date_features": ["era"]}, "unknown date feature"),
        ({"test_share": 1.5}, "test_share"),
        ({"null_threshold": 80}, "null_threshold"),
        ({"dates": "x", "json": "x"}, "conflicting roles"),
        ({"one_hot": "y"}, "conflicting roles"),
        ({"one_hot": "x", "outliers": "x"}, "conflicting roles"),
        ({"null_treshold": 0.5}, "unknown setting"),
    ],
)
def test_rejects_invalid_settings(options, message):
    with pytest.raises(ValueError, match=message):
        Settings.from_mapping({"target": "y"} | options)


@pytest.mark.parametrize(
    "option", ["key", "keep", "one_hot", "binned", "outliers", "dates", "split_column"]
)
def test_rejects_unknown_columns(spark, raw, option):
    with pytest.raises(ValueError, match=r"lacks the columns \['absent'\]"):
        prepare(spark, raw, Settings("the.class", **{option: "absent"}))


def test_csv_and_dataframe_sources_give_same_result(spark, raw, tmp_path):
    options = {"one_hot": "colour", "binned": "a size, sparse", "outliers": "count"}
    settings = Settings("the.class", key="id", sentinel=-999, **options)
    raw.write.csv(f"{tmp_path}/raw", header=True)
    from_dataframe, from_csv = (
        prepare(spark, source, settings) for source in (raw, f"{tmp_path}/raw")
    )
    scaled_df = from_dataframe.variants["median"].scaled
    assert sorted(rows(scaled_df)) == sorted(rows(from_csv.variants["median"].scaled))
    one_hot_columns = ["colour_Missing", "colour_Red", "colour_blue", "colour_red"]
    assert list(from_dataframe.features.values()) == [
        "a size",
        "count",
        *one_hot_columns,
    ]
    assert "Exchange" not in explain_plan(scaled_df) and "Python" not in explain_plan(
        scaled_df
    )


def test_fits_only_on_train_split_by_default(spark, frame):
    data = [(x, x % 2, "train") for x in (0, 1, 2, 3, 4)] + [
        (None, 0, "test"),
        (6, 1, "test"),
        (7, 1, "test"),
    ]
    settings = Settings("y", split_column="part", outliers="x")
    scaled_df = (
        prepare(spark, frame("x int, y int, part string", data), settings)
        .variants["median"]
        .scaled
    )
    assert values(scaled_df.where("split = 'test'"), "x") == [0.5, 1.5]


@pytest.mark.parametrize("unseen_code", [None, -1])
def test_unseen_category_maps_to_configured_code(spark, frame, unseen_code):
    df = frame(
        "c string, y int, split string",
        [("a", 1, "train"), ("b", 0, "train"), ("new", 0, "test")],
    )
    settings = Settings("y", split_column="split", unseen_code=unseen_code)
    assert values(prepare(spark, df, settings).variants["median"].imputed, "c") == [
        1,
        0,
        unseen_code,
    ]


def test_embeddings_are_scaled_per_split_and_recipe_uses_train_statistics(spark, frame):
    data = [
        (x, "w" * x, x % 2, split)
        for split, sizes in (("train", (0, 3)), ("test", (3, 6)))
        for x in sizes
    ]
    df = frame("x int, t string, y int, split string", data)
    options = {
        "texts": "t",
        "embedding_size": 2,
        "encoder": lambda: lambda texts: [[len(text), 4] for text in texts],
    }
    variants = prepare(
        spark, df, Settings("y", split_column="split", scale_per_split=True, **options)
    ).variants
    assert sorted(rows(variants["median"].scaled, "x", "t_vec_0")) == [
        (0, 0),
        (0, 0),
        (1, 1),
        (1, 1),
    ]
    assert values(variants["median"].recipe.transform(df), "t_vec_0") == pytest.approx(
        [0, 1, 1, 10 / 52**0.5]
    )


def test_stratified_split_is_exact_without_key_column(spark, frame):
    df = frame("`x.y` int, y int", [(1, 0)] * 10 + [(2, 1)] * 10)
    imputed_df = (
        prepare(spark, df, Settings("y", test_share=0.2)).variants["median"].imputed
    )
    assert sorted(values(imputed_df.where("split = 'test'"), "y")) == [0, 0, 1, 1]


def test_fixed_width_binning_detects_integer_column_after_imputation(spark, raw):
    settings = Settings(
        "the.class", keep="count", binned="count", binning="equalfixed", scaling=None
    )
    assert set(
        values(prepare(spark, raw, settings).variants["median"].scaled, "count")
    ) == set(range(0, 60, 10))


@pytest.mark.parametrize("keep", ["count", "colour", "sparse"])
def test_stages_without_columns_are_skipped(spark, raw, keep):
    assert (
        prepare(spark, raw, Settings("the.class", keep=keep))
        .variants["median"]
        .scaled.count()
        == 58
    )


def test_job_count_does_not_grow_with_column_count(spark):
    def count_jobs(width: int) -> int:
        columns = [
            f"{dtype}(hash(id, {i}) % 3) AS {dtype}{i}"
            for i in range(width)
            for dtype in ("double", "string")
        ]
        spark.sparkContext.setJobGroup(f"width {width}", "")
        prepare(
            spark, spark.range(50).selectExpr("id % 2 AS y", *columns), Settings("y")
        )
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"width {width}")
        )

    assert 0 < count_jobs(1) == count_jobs(12)


def test_saved_recipe_reproduces_features_for_all_column_roles(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(encode, "MAX_LITERAL_CODES", 2)
    df = frame(
        "id int, j string, r string, m string, d string, v string, t string, y int",
        [
            (
                i,
                json.dumps({"k": i, "s": s}),
                hex(i),
                f"C{i}",
                f"2024-01-{i + 10}",
                f"[{i}, {i * i}]",
                f"w{i}",
                i % 2,
            )
            for i, s in enumerate("abc" * 4)
        ],
    )
    roles = {
        "json": "j",
        "radix": "r",
        "mixed": "m",
        "dates": "d",
        "vectors": "v",
        "texts": "t",
    }
    settings = Settings(
        "y",
        key="id",
        pca_components=2,
        embedding_size=4,
        binned="j_k",
        scaling="standard",
        **roles,
    )
    preparation = prepare(spark, df, settings)
    preparation.variants["median"].recipe.save(f"{tmp_path}/recipe")
    expected = to_pandas(preparation.variants["median"].scaled, "id")[
        list(preparation.features)
    ]
    assert to_pandas(apply_saved_step(spark, f"{tmp_path}/recipe", df.drop("y")), "id")[
        expected.columns
    ].equals(expected)
    with pytest.raises(ValueError, match=r"lacks the columns \['d'\]"):
        apply_saved_step(spark, f"{tmp_path}/recipe", df.drop("d"))


def test_steps_work_in_an_mllib_pipeline(raw, tmp_path):
    features = ["a size", "count"]
    stages = [
        StepEstimator(fit_gaussian_fill, features),
        StepEstimator(fit_fill, ["sparse"], "max"),
        StepEstimator(fit_power_transform, ["count"], "yeo_johnson"),
        StepEstimator(fit_boosted, features, "the.class", boosting=Boosting(trees=2)),
    ]
    model = Pipeline(stages=stages).fit(raw)
    model.save(f"{tmp_path}/model")
    assert rows(PipelineModel.load(f"{tmp_path}/model").transform(raw)) == rows(
        model.transform(raw)
    )


def test_written_csv_stages_can_be_scored(spark, raw, tmp_path):
    settings = Settings(
        "the.class", key="id", sentinel=-999, strategies="min, max", test_share=0.3
    )
    prepare(spark, raw, settings).write(str(tmp_path), ("draft", "scaled"))
    scores_df = score_variants(spark, str(tmp_path), "the.class", ["id"])
    assert sorted(
        rows(scores_df, "stage", "strategy", "status", "n_train", "n_test")
    ) == [
        ("draft", "none", "untrainable", 40, 18),
        ("scaled", "max", "ok", 40, 18),
        ("scaled", "min", "ok", 40, 18),
    ]


def test_additional_strategies_add_few_spark_jobs(spark, raw):
    def count_jobs(strategies: str) -> int:
        spark.sparkContext.setJobGroup(strategies, "")
        try:
            prepare(
                spark,
                raw,
                Settings(
                    "the.class",
                    key="id",
                    strategies=strategies,
                    binned="count",
                    outliers="a size",
                ),
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(strategies))

    assert 0 < count_jobs("mean, median, max, min") <= count_jobs("mean, median") + 3


@pytest.mark.parametrize("binning", ["equalfrequency", "equalfixed"])
def test_multi_strategy_run_matches_single_strategy_runs(spark, raw, binning):
    options = {
        "binned": "count",
        "binning": binning,
        "outliers": "a size, count",
        "test_share": 0.3,
        "scale_per_split": True,
    }
    combined = prepare(
        spark, raw, Settings("the.class", key="id", strategies="max, min", **options)
    )
    for strategy in ("max", "min"):
        single_df = (
            prepare(
                spark,
                raw,
                Settings("the.class", key="id", strategies=strategy, **options),
            )
            .variants[strategy]
            .scaled
        )
        stacked_df = (
            combined.stacked("scaled")
            .where(f"strategy = '{strategy}'")
            .drop("strategy")
        )
        assert (
            sorted(rows(stacked_df))
            == sorted(rows(combined.variants[strategy].scaled))
            == sorted(rows(single_df))
        )


def test_digit_only_csv_column_with_date_pattern_is_parsed_as_date(spark, tmp_path):
    (tmp_path / "table.csv").write_text("id,due,y\n1,05012024,a\n2,,b\n3,09032020,a\n")
    settings = Settings.from_mapping(
        {"target": "y", "key": "id", "date_patterns": {"due": "ddMMyyyy"}}
    )
    variant = prepare(spark, f"{tmp_path}/table.csv", settings).variants["median"]
    assert sorted(rows(variant.imputed, "id", "due_year", "due_day")) == [
        (1, 2024, 5),
        (2, 2022, 7),
        (3, 2020, 9),
    ]
    variant.recipe.save(f"{tmp_path}/recipe")
    assert values(
        apply_saved_step(spark, f"{tmp_path}/recipe", f"{tmp_path}/table.csv"),
        "due_day",
    ) == [0, 0.5, 1]


def test_large_stages_round_trip_through_size_limited_gzip_files(
    spark, raw, tmp_path, monkeypatch
):
    settings = Settings("the.class", key="id", keep="count", strategies="min, max")
    preparation = prepare(spark, raw.coalesce(1), settings, str(tmp_path))
    assert len(list(tmp_path.glob("*/*/*.csv"))) == 6

    monkeypatch.setattr(csv_files, "MAX_PLAIN_CELLS", 200)
    monkeypatch.setattr(csv_files, "CELLS_PER_GZIP_FILE", 100)
    preparation.write(str(tmp_path))
    assert (
        not list(tmp_path.glob("*/*/*.csv"))
        and len(find_variants(spark, str(tmp_path))) == 6
    )
    assert [
        len(pd.read_csv(path))
        for path in sorted(tmp_path.glob("scaled/strategy=max/*.csv.gz"))
    ] == [25, 25, 8]
    stored_df = read_variant(spark, str(tmp_path), "scaled", "max")
    assert sorted(rows(stored_df)) == sorted(rows(preparation.variants["max"].scaled))


@pytest.fixture
def untuned(spark):
    """Yield the session with the codegen method size limit unset, as it may be in a caller-provided session."""
    original_limit = spark.conf.get(METHOD_LIMIT_KEY)
    spark.conf.unset(METHOD_LIMIT_KEY)
    yield spark
    spark.conf.set(METHOD_LIMIT_KEY, original_limit)


def test_wide_result_with_embedding_stays_within_codegen_method_limit(untuned, capsys):
    columns = [f"DOUBLE(hash(id, {i})) AS x{i}" for i in range(28)]
    df = untuned.range(40).selectExpr("id % 2 AS y", "STRING(id) AS note", *columns)
    settings = Settings("y", texts="note", embedding_size=4, binned="x0", outliers="x1")
    scaled_df = prepare(untuned, df, settings).variants["median"].scaled
    assert len(scaled_df.collect()) == 40
    scaled_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


@pytest.mark.parametrize("own, used", [(None, "8000"), ("9000", "9000")])
def test_stage_writes_apply_codegen_method_limit_and_restore_session_config(
    untuned, raw, monkeypatch, own, used
):
    limits = []
    monkeypatch.setattr(
        workflow,
        "write_stage",
        lambda *_: limits.append(untuned.conf.get(METHOD_LIMIT_KEY)),
    )
    if own:
        untuned.conf.set(METHOD_LIMIT_KEY, own)
    prepare(untuned, raw, Settings("the.class", keep="count"), "unused")
    assert limits == [used] * 3 and untuned.conf.get(METHOD_LIMIT_KEY, None) == own
