"""Export datasets for use outside Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.expressions import quoted, select
from tablewright.functions.missing import nullify_missing
from tablewright.operators.impute import fit_fill
from tablewright.operators.rows import outer_join_by_key, union_with_source
from tablewright.operators.sampling import IS_TEST, IS_TRAIN, SPLIT
from tablewright.operators.scale import fit_grouped_scaler
from tablewright.plans.parallel import map_concurrently, run_concurrently
from tablewright.settings import Settings
from tablewright.sources.csv_files import CsvFiles, write_csv
from tablewright.sources.tables import Source
from tablewright.workflows.labelling import label_table


def export_labelled(
    spark: SparkSession, source: Source, settings: Settings, output_dir: str
) -> DataFrame:
    """Write the ``label_table`` output to ``<output_dir>/labelled`` with the encoded target column last, and return it."""
    labelled_df = label_table(spark, source, settings).table
    non_target_columns = [
        name for name in labelled_df.columns if name != settings.target
    ]
    export_df = select(
        nullify_missing(labelled_df, non_target_columns),
        [*non_target_columns, settings.target],
    )
    write_csv(export_df, f"{output_dir}/labelled")
    return export_df


def write_splits(
    df: DataFrame,
    key_columns: Sequence[str],
    column_groups: dict[str, Sequence[str]],
    output_dir: str,
) -> None:
    """Write each column group as ``train_<name>`` and ``test_<name>``, including ``key_columns`` as the join key."""
    datasets = [
        (df.filter(condition), f"{output_dir}/{split}_{name}", [*key_columns, *columns])
        for split, condition in (("train", IS_TRAIN), ("test", IS_TEST))
        for name, columns in column_groups.items()
    ]
    map_concurrently(df.sparkSession, lambda dataset: write_csv(*dataset), datasets)


def read_splits(
    spark: SparkSession,
    folder: str,
    key_columns: Sequence[str],
    column_groups: Sequence[str],
) -> DataFrame:
    """Read the output of ``write_splits``, joining the column groups by key and tagging each row with its split."""
    names = [(split, group) for split in ("train", "test") for group in column_groups]
    tables = dict(
        zip(
            names,
            map_concurrently(
                spark,
                lambda name: CsvFiles(f"{folder}/{'_'.join(name)}").read(spark),
                names,
            ),
        )
    )
    splits = {
        split: outer_join_by_key(
            [tables[split, group] for group in column_groups], key_columns
        )
        for split in ("train", "test")
    }
    return union_with_source(splits, SPLIT)


def export_train_test(
    df: DataFrame,
    key_columns: Sequence[str],
    features: Sequence[str],
    label: str,
    output_dir: str,
) -> DataFrame:
    """Write the unmodified input to ``draft``, plus the imputed features, targets and scaled features of each split.

    Missing values are imputed with the training median; each split is min-max scaled independently. Returns the scaled rows.
    """
    labelled_df = df.filter(
        f"{quoted(label)} IS NOT NULL AND ({IS_TRAIN} OR {IS_TEST})"
    )
    imputed_df = fit_fill(labelled_df.filter(IS_TRAIN), features).transform(labelled_df)

    def write_scaled() -> DataFrame:
        scaled_df = fit_grouped_scaler(imputed_df, features, SPLIT).transform(
            imputed_df
        )
        write_splits(scaled_df, key_columns, {"scaled_features": features}, output_dir)
        return scaled_df

    return run_concurrently(
        df.sparkSession,
        write_scaled,
        lambda: write_csv(df, f"{output_dir}/draft"),
        lambda: write_splits(
            imputed_df,
            key_columns,
            {"features": features, "targets": [label]},
            output_dir,
        ),
    )[0]
