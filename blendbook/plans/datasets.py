"""Dataset jobs: prepare the challenge data for users, publish it and copy it between environments."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blendbook import settings
from blendbook.models.features import (
    LABEL,
    feature_vector,
    missing_feature_count,
    select_layer,
)
from blendbook.operators import datasets, user_sql
from blendbook.operators.guards import count_constraint_violations
from blendbook.operators.joins import union_all
from blendbook.plans.selections import get_targets
from blendbook.session import run_concurrently
from blendbook.sources.schemas import (
    INPUT_TABLES,
    LAYERS,
    OBJECTS,
    PANEL,
    PREDICTIONS,
    TARGETS,
    WAREHOUSE_JOBS,
)
from blendbook.sources.shards import export_tables, load_tables
from blendbook.sources.warehouse import Warehouse

# User-facing table names for the panel layers and the targets.
LAYER_TABLES = {
    "training": "d_train",
    "evaluation": "d_holdout",
    "inference": "d_inference",
}
TARGET_TABLE = "t_target"
BACKFILL_TABLE = "d_backfill_inference"

# Natural keys for tables whose sources don't enforce a primary key.
NATURAL_KEYS = {
    WAREHOUSE_JOBS.name: ("job_id",),
    PANEL.name: ("obs_date", "ticker"),
    TARGETS.name: ("challenge", "obs_date", "ticker"),
    PREDICTIONS.name: ("challenge", "stage", "user_id", "obs_date", "ticker"),
}
# Additional key columns that are nullable: holdout predictions have no round.
NULLABLE_KEYS = {PREDICTIONS.name: ("round_date",)}

# The default script ranks each date's tickers by four-week return. It ranks within narrow return buckets
# and offsets by the row count of the higher buckets, so that no date has to fit into a single task.
MOMENTUM_SCRIPT = """
WITH best AS (
    SELECT obs_date, ticker, max(ret_close_4w) AS momentum
    FROM features
    WHERE obs_date IS NOT NULL AND ticker IS NOT NULL AND abs(ret_close_4w) < double('infinity')
    GROUP BY obs_date, ticker
), levels AS (
    SELECT obs_date, momentum, floor(atan(momentum) * 4096) AS band, count(*) AS tied
    FROM best
    GROUP BY obs_date, momentum
), bands AS (
    SELECT obs_date, band,
           sum(sum(tied)) OVER (PARTITION BY obs_date) AS n_peers,
           sum(sum(tied)) OVER (PARTITION BY obs_date ORDER BY band DESC) - sum(tied) AS above
    FROM levels
    GROUP BY obs_date, band
), ranks AS (
    SELECT obs_date, momentum, n_peers,
           above + sum(tied) OVER (PARTITION BY obs_date, band ORDER BY momentum DESC) - tied + 1 AS momentum_rank
    FROM levels JOIN bands USING (obs_date, band)
)
SELECT obs_date, ticker, momentum, n_peers, momentum_rank
FROM best JOIN ranks USING (obs_date, momentum)
"""


def user_dataset(
    warehouse: Warehouse, dataset: str, layer: str, script: str | None
) -> DataFrame:
    """Store and return the output of the user's script on a layer, or return the layer if there is no script."""
    layer_df = select_layer(warehouse.table(PANEL), layer)
    if not script:
        return layer_df
    return warehouse.replace(
        f"{dataset}.{LAYER_TABLES[layer]}", user_sql.run_script(script, layer_df)
    )


def user_sql_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    script: str | None = MOMENTUM_SCRIPT,
    dataset: str = settings.HOUSE_USER,
) -> DataFrame:
    """Run a user's SQL script on each layer and store the outputs in the user's dataset.

    The script reads the layer as the table "features". A script that modifies data or reads any other source
    raises `ScriptValidationError`. Returns the union of the three outputs with a `layer` column.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    outputs = run_concurrently(
        spark,
        *(partial(user_dataset, warehouse, dataset, layer, script) for layer in LAYERS),
    )
    return union_all(
        df.select(lit(layer).alias("layer"), "*") for layer, df in zip(LAYERS, outputs)
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each panel row's feature vector, with missing values imputed as 0, and the number imputed."""
    return (
        Warehouse(spark, data_dir, output_dir)
        .table(PANEL)
        .select(
            "layer",
            "obs_date",
            "ticker",
            LABEL,
            feature_vector().alias("features"),
            missing_feature_count().alias("n_filled"),
        )
    )


def inference_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    round_date: date | None = None,
) -> DataFrame:
    """Backfill the inference dataset for one round, or all rounds, from the vendor's signal list."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    panel = warehouse.table(PANEL)
    objects = warehouse.table(OBJECTS)
    if round_date is None:
        return warehouse.replace(
            BACKFILL_TABLE, datasets.build_signal_features(objects, panel)
        )
    signal_features = datasets.build_signal_features(
        objects, panel.filter(col("obs_date") == round_date)
    )
    return warehouse.replace(
        BACKFILL_TABLE, signal_features.filter(col("signal_date") == round_date)
    )


def sample_data_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = (),
    sharded: bool = True,
) -> DataFrame:
    """Publish the selected challenge tables (all by default) as gzip CSV, along with their sizes in bytes.

    Reads the export back the same way a user's model does and returns a column profile of the loaded data.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    available = {
        name: select_layer(warehouse.table(PANEL), layer)
        for layer, name in LAYER_TABLES.items()
    }
    available[TARGET_TABLE] = get_targets(warehouse, [settings.PANEL_CHALLENGE]).drop(
        "challenge"
    )
    if unknown := set(tables) - set(available):
        raise ValueError(
            f"Unknown tables {sorted(unknown)}; choose from {list(available)}."
        )
    selected = {name: available[name] for name in tables or available}
    path = (settings.PANEL_CHALLENGE, "sample_data")
    with warehouse.publish(*path) as folder:
        sizes = export_tables(spark, selected, folder, sharded)
        warehouse.files.create_json(f"{folder}/bytes.json", sizes)
    loaded = load_tables(
        spark,
        warehouse.published(*path),
        {name: df.schema for name, df in selected.items()},
    )
    return datasets.union_table_reports(
        {name: datasets.profile_columns(df) for name, df in loaded.items()}
    )


def mirror_tables(
    source: Warehouse, destination: Warehouse, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Overwrite each destination table with its source table and return the copies by name."""

    def copy_table(name: str) -> DataFrame:
        return destination.replace(name, source.table(name))

    return dict(
        zip(
            tables,
            run_concurrently(
                source.spark, *(partial(copy_table, name) for name in tables)
            ),
        )
    )


def warehouse_mirror(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    destination_dir: str | None = None,
    tables: Sequence[str] = (PANEL.name, TARGETS.name, PREDICTIONS.name),
) -> DataFrame:
    """Copy the challenge tables to another environment's output directory and profile the copies."""
    copies = mirror_tables(
        Warehouse(spark, data_dir, output_dir),
        Warehouse(spark, None, destination_dir),
        tables,
    )
    return datasets.union_table_reports(
        {name: datasets.profile_table(df) for name, df in copies.items()}
    )


def key_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicate keys and rows with nulls in required columns for every input table."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return datasets.union_table_reports(
        {
            name: count_constraint_violations(
                warehouse.table(table),
                table.key or NATURAL_KEYS[name],
                table.required,
                NULLABLE_KEYS.get(name, ()),
            )
            for name, table in INPUT_TABLES.items()
        }
    )
