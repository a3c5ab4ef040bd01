"""The preprocessing recipe that transforms the feature table into the model matrix.

A matrix row holds an array of numeric values and the indices of the active one-hot indicators.
Separate columns would not work: levels are entered manually, so cardinality grows with the data,
and case-insensitive column names make ``gender_WOMAN`` collide with ``gender_woman``. Levels are
instead stored in a lookup table and joined in.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_zip,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    posexplode,
)

from creditloom.features.arrears import MAX_AMOUNT_COLUMNS
from creditloom.features.catalog import CATEGORICAL_FEATURES, get_categorical_features
from creditloom.functions.amounts import or_zero
from creditloom.operators.concurrent import run_concurrently
from creditloom.operators.frames import (
    literal_array,
    literal_rows,
    alias_columns,
    union_by_name,
)
from creditloom.operators.joins import lookup_join
from creditloom.operators.measures import total
from creditloom.operators.running import running_totals
from creditloom.preparation.profile import (
    level_counts,
    category_as_string,
    log_transform,
    choose_numeric_actions,
)
from creditloom.storage import files
from creditloom.storage.scratch import materialize


@dataclass(frozen=True)
class Recipe:
    """Fitted preprocessing steps: the features to keep, log-transform, drop and one-hot encode.

    ``encoded`` maps each encoded feature to its number of indicators. ``levels`` maps each
    ``feature`` and ``level`` to its indicator ``position``, in code point order. A feature's first
    level is the reference level and has no indicator, so it encodes as all zeros, as do nulls and
    levels unseen during fitting.
    """

    kept: list[str]
    logged: list[str]
    dropped: list[str]
    encoded: dict[str, int]
    levels: DataFrame = field(compare=False)

    @classmethod
    def fit(cls, df: DataFrame) -> "Recipe":
        """Fit a recipe to the features in ``df``. It is scanned twice, so materialize it first."""
        actions, (indicator_counts, levels_df) = run_concurrently(
            df.sparkSession,
            lambda: choose_numeric_actions(df),
            lambda: _index_levels(df),
        )
        passthrough_features = [
            feature for feature, action in actions.items() if action == "keep"
        ]
        log_features = [
            feature for feature, action in actions.items() if action == "log"
        ]
        used_features = {*passthrough_features, *log_features, *indicator_counts}
        features = [*actions, *get_categorical_features(df.columns)]
        return cls(
            passthrough_features,
            log_features,
            [name for name in features if name not in used_features],
            indicator_counts,
            levels_df,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recipe":
        """Load the recipe that :meth:`save` wrote to ``path``."""
        decisions = files.read_json(spark, f"{path}/decisions.json")
        return cls(**decisions, levels=spark.read.parquet(f"{path}/levels"))

    def save(self, path: str) -> None:
        """Write the recipe to a new directory at ``path``."""
        self.levels.write.parquet(f"{path}/levels")
        files.write_json(
            self.levels.sparkSession, f"{path}/decisions.json", self.decisions
        )

    @property
    def decisions(self) -> dict:
        """All fields except ``levels``, as a small JSON-serializable dict."""
        return {
            name: getattr(self, name)
            for name in ("kept", "logged", "dropped", "encoded")
        }

    @property
    def number_columns(self) -> list[str]:
        """The column names for the elements of the ``numbers`` array."""
        return [*self.kept, *(f"{feature}_log" for feature in self.logged)]

    @property
    def widths(self) -> dict[str, int]:
        """The number of matrix columns per feature, in column order, omitting those with none."""
        indicator_counts = {
            feature: width for feature, width in self.encoded.items() if width
        }
        return dict.fromkeys([*self.kept, *self.logged], 1) | indicator_counts

    @property
    def width(self) -> int:
        """The number of matrix columns."""
        return sum(self.widths.values())

    def columns(self) -> DataFrame:
        """Return each matrix column's ``position``, name (``feature``) and ``source`` feature."""
        names = self.number_columns
        rows = zip(range(len(names)), names, [*self.kept, *self.logged], strict=True)
        column_types = {"position": "long", "feature": "string", "source": "string"}
        numeric_df = literal_rows(self.levels.sparkSession, rows, **column_types)
        offset_position = col("position") + len(names)
        return union_by_name(
            [
                numeric_df,
                self._indicator_columns().withColumn("position", offset_position),
            ]
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the matrix row in sparse (``numbers``, ``indicators``) and dense (``features``) form.

        Null overdue amounts become 0, since a borrower absent from all ageing snapshots has nothing
        overdue. All other nulls are preserved.
        """

        def numeric_column(feature: str) -> Column:
            return or_zero(feature) if feature in MAX_AMOUNT_COLUMNS else col(feature)

        indexed_df, position_columns = df, []
        lookup_df = self._indicator_columns().select(
            col("feature").alias("_name"), "position"
        )
        for feature in filter(self.encoded.get, self.encoded):
            position_columns.append(f"_position_{len(position_columns)}")
            indicator_name = concat(lit(f"{feature}_"), category_as_string(df, feature))
            positions_df = lookup_df.withColumnRenamed("position", position_columns[-1])
            indexed_df = lookup_join(
                indexed_df.withColumn("_name", indicator_name), positions_df, "_name"
            )

        numeric_values = array(
            *map(numeric_column, self.kept),
            *(log_transform(numeric_column(f)) for f in self.logged),
        )
        sparse_df = indexed_df.select(
            *df.columns,
            numeric_values.cast("array<double>").alias(
                "numbers", metadata={"names": self.number_columns}
            ),
            array_compact(array(*position_columns))
            .cast("array<int>")
            .alias("indicators"),
        )
        return sparse_df.withColumn("features", self.written_out())

    def written_out(self) -> Column:
        """Build the dense array: ``numbers`` followed by the one-hot expansion of ``indicators``.

        Zeros between active indicators are generated as one run to avoid a lookup per level.
        """
        num_indicators = sum(self.encoded.values())
        runs = []
        start = "0"
        for i in range(len(self.encoded) + 1):
            active_index = f"coalesce(get(indicators, {i}), {num_indicators})"
            runs.append(f"array_repeat(0D, {active_index} - {start}), array(1D)")
            start = f"({active_index} + 1)"
        return expr(
            f"concat(numbers, slice(concat({', '.join(runs)}), 1, {num_indicators}))"
        )

    def cells(self, df: DataFrame, *id_columns: str, **arrays: Column) -> DataFrame:
        """Explode ``arrays`` into rows of ``id_columns``, ``feature`` and each array's element."""
        exploded = posexplode(arrays_zip(*alias_columns(**arrays))).alias(
            "position", "cell"
        )
        values_df = df.select(*id_columns, exploded).withColumn(
            "position", col("position").cast("long")
        )
        return lookup_join(values_df, self.columns(), "position").select(
            *id_columns, "feature", "cell.*"
        )

    def _indicator_columns(self) -> DataFrame:
        indicator_name = concat_ws("_", "feature", "level")
        indexed_df = self.levels.filter(col("position").isNotNull())
        return indexed_df.select(
            "position", *alias_columns(feature=indicator_name, source=col("feature"))
        )


def _index_levels(df: DataFrame) -> tuple[dict[str, int], DataFrame]:
    """Build a recipe's ``encoded`` and ``levels``, indexing high-cardinality features in slices."""
    features = sorted(CATEGORICAL_FEATURES)
    feature_index = (
        array_position(literal_array(features, "string"), col("feature")) - 1
    )
    levels_df = level_counts(df).filter(col("level").isNotNull())
    levels_df = materialize(
        levels_df.select("feature", "level", feature_index.alias("number"))
    )
    cardinalities = levels_df.groupBy("feature").count().collect()
    indicator_counts = {
        feature: num_levels - 1 for feature, num_levels in sorted(cardinalities)
    }

    offsets = [
        sum(width for other, width in indicator_counts.items() if other < name)
        for name in features
    ]
    ranked_df = running_totals(
        levels_df, "number", ["level"], {"earlier": total(lit(1))}
    )
    position = literal_array(offsets, "long")[col("number")] + col("earlier") - 1
    return indicator_counts, materialize(
        ranked_df.select("feature", "level", position.alias("position"))
    )
