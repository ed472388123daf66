import json

import pytest

from tablewright.cli import main
from tests.helpers import rows


def test_profile_prepare_score_and_apply(spark, small_data_dir, tmp_path, capsys):
    wines_path = f"{small_data_dir}/wine_samples.parquet"
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"target": "quality", "key": "sample_id", "split_column": "split"})
    )

    main(["profile", wines_path])
    assert "continuous" in capsys.readouterr().out
    main(
        [
            "prepare",
            wines_path,
            str(settings_path),
            f"{tmp_path}/out",
            "--save-recipes",
            f"{tmp_path}/recipes",
        ]
    )
    main(
        [
            "score",
            f"{tmp_path}/out",
            "--target",
            "quality",
            "--key",
            "sample_id",
            "--save",
            f"{tmp_path}/scores",
        ]
    )
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    assert sorted(rows(scores_df, "status", "place")) == [
        ("ok", 1),
        ("ok", 2),
        ("ok", 3),
    ]
    main(
        ["apply", wines_path, f"{tmp_path}/recipes/median", "--save", f"{tmp_path}/new"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/new").filter("alcohol < 2").count()
        == spark.read.parquet(wines_path).count()
    )


def test_best_model_from_search_scores_raw_rows(spark, small_data_dir, tmp_path):
    payments_path = f"{small_data_dir}/card_payments.parquet"
    settings_path = tmp_path / "settings.json"
    options = {
        "keep": "v14, amount",
        "split_column": "split",
        "strategies": "mean, max",
    }
    settings_path.write_text(
        json.dumps({"target": "is_fraud", "key": "payment_id", **options})
    )
    main(
        [
            "prepare",
            payments_path,
            str(settings_path),
            f"{tmp_path}/out",
            "--save-recipes",
            f"{tmp_path}/recipes",
        ]
    )
    spark.read.parquet(payments_path).filter("is_fraud = 0").write.parquet(
        f"{tmp_path}/out/scaled/strategy=one_class"
    )

    search_args = [
        "search",
        f"{tmp_path}/out",
        "--target",
        "is_fraud",
        "--key",
        "payment_id",
        "--save",
        f"{tmp_path}/board",
    ]
    search_args += ["--models", "boosted", "--trees", "1"]
    main(
        [
            *search_args,
            "--recipes",
            f"{tmp_path}/recipes",
            "--export",
            f"{tmp_path}/best",
        ]
    )
    ranked_counts_df = (
        spark.read.parquet(f"{tmp_path}/board")
        .groupBy("strategy", "model")
        .agg({"place": "count"})
    )
    assert sorted(rows(ranked_counts_df)) == [
        ("max", "boosted", 7),
        ("mean", "boosted", 7),
        ("one_class", "boosted", 0),
    ]
    main(
        [
            "apply",
            payments_path,
            f"{tmp_path}/best/model",
            "--save",
            f"{tmp_path}/scored",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/scored").filter("prediction IS NULL").isEmpty()
    )


def test_runs_job_by_name(spark, small_data_dir, capsys):
    main(["run", "binary_metrics", small_data_dir])
    assert "precision" in capsys.readouterr().out


def test_exits_with_error_on_invalid_settings(spark, small_data_dir, tmp_path, capsys):
    (tmp_path / "settings.json").write_text("{}")
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "prepare",
                f"{small_data_dir}/wine_samples.parquet",
                f"{tmp_path}/settings.json",
                f"{tmp_path}/out",
            ]
        )
    assert (
        "exactly one target" in capsys.readouterr().err
        and not (tmp_path / "out").exists()
    )
