"""Fitted preprocessing model: date formats, fill values, risk thresholds, category codes and scaling ranges."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from emberline.functions.risk import RiskThresholds
from emberline.operators.cleaning import (
    ColumnProfile,
    census,
    get_column_kinds,
    impute,
    build_profiles_from_counts,
)
from emberline.operators.encoding import (
    DICTIONARY_SCHEMA,
    label_encode,
    assign_category_codes,
)
from emberline.operators.features import (
    find_date_column,
    derive_features,
    minmax_scale,
    parse_dates,
    find_risk_column,
)
from emberline.operators.frequencies import column_quantiles
from emberline.runtime.frames import create_local_df, get_existing_columns
from emberline.schema import (
    BRIGHTNESS_THRESHOLDS,
    ENCODED_COLUMNS,
    POWER_THRESHOLD_QUANTILES,
    RISK_COLUMN,
    SCALED_COLUMNS,
    TEXT,
)
from emberline.sources.files import read_json, write_json
from emberline.sources.tables import write_table


@dataclass(frozen=True)
class FittedPreprocessor:
    """The fitted parameters needed to preprocess new detections exactly like the training data."""

    profiles: dict[str, ColumnProfile]
    risk_cuts: RiskThresholds
    dictionary: DataFrame
    date_formats: tuple[str, ...] = ()

    @classmethod
    def fit(cls, df: DataFrame, date_formats: Sequence[str] = ()) -> Self:
        """Fit on a deduplicated DataFrame. Non-ISO dates are parsed with ``date_formats``, tried in order.

        Imputation, feature derivation and encoding depend on each other, but each derived column has a single source
        column. All parameters can therefore be computed from the source columns' value counts, reading each column once.
        """
        df = _cast_date_to_string(df)
        with census(df) as counts:
            profiles = build_profiles_from_counts(counts, get_column_kinds(df))
            thresholds = (
                _compute_power_thresholds(counts, profiles["frp"])
                if find_risk_column(df) == "frp"
                else BRIGHTNESS_THRESHOLDS
            )
            dictionary = _build_category_dictionary(
                counts,
                _get_category_source_columns(df),
                profiles,
                thresholds,
                date_formats,
            )
            return cls(profiles, thresholds, dictionary, tuple(date_formats))

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute nulls, derive features, then encode and scale them. Each row is transformed independently."""
        parsed_df = parse_dates(
            impute(_cast_date_to_string(df), self.profiles), self.date_formats
        )
        features_df = derive_features(parsed_df, self.risk_cuts)
        encoded_df = label_encode(
            features_df,
            get_existing_columns(features_df, ENCODED_COLUMNS),
            self.dictionary,
        )
        scaling_profiles = {
            name: self.profiles[name]
            for name in SCALED_COLUMNS
            if name in self.profiles
        }
        return minmax_scale(
            encoded_df,
            {
                name: (profile.minimum, profile.maximum)
                for name, profile in scaling_profiles.items()
            },
        )

    def save(self, path: str) -> None:
        """Save the fitted parameters to a directory, overwriting any previous save."""
        spark = self.dictionary.sparkSession
        write_json(spark, f"{path}/parameters.json", None)
        write_table(self.dictionary, f"{path}/dictionary")
        columns = {name: asdict(profile) for name, profile in self.profiles.items()}
        parameters = {
            "columns": columns,
            "risk_cuts": self.risk_cuts,
            "date_formats": self.date_formats,
        }
        write_json(spark, f"{path}/parameters.json", parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a preprocessor written by :meth:`save`. An interrupted save is treated as missing."""
        parameters = read_json(spark, f"{path}/parameters.json")
        if parameters is None:
            raise FileNotFoundError(f"No saved preparation in {path}.")
        profiles = {
            name: ColumnProfile(**fields)
            for name, fields in parameters["columns"].items()
        }
        dictionary = spark.read.schema(DICTIONARY_SCHEMA).parquet(f"{path}/dictionary")
        return cls(
            profiles,
            tuple(parameters["risk_cuts"]),
            dictionary,
            tuple(parameters.get("date_formats", ())),
        )


def build_parameter_table(
    spark: SparkSession, profiles: dict[str, ColumnProfile]
) -> DataFrame:
    """Return the fill values and ranges as a DataFrame with one row per column."""
    rows = []
    for name, profile in profiles.items():
        fill_values = (
            (None, profile.fill) if profile.kind == TEXT else (profile.fill, None)
        )
        rows.append(
            (name, profile.kind, *fill_values, profile.minimum, profile.maximum)
        )
    fill_columns = "fill_number double, fill_text string"
    range_columns = "min_value double, max_value double"
    return create_local_df(
        spark, rows, f"column_name string, kind string, {fill_columns}, {range_columns}"
    )


def _cast_date_to_string(df: DataFrame) -> DataFrame:
    """Cast a non-string date column to string, because dates are imputed before they are parsed."""
    date_column = find_date_column(df)
    if date_column is None or dict(df.dtypes)[date_column] == "string":
        return df
    return df.withColumn(
        date_column,
        expr(f"left(string({date_column}), {19 if date_column == 'datetime' else 10})"),
    )


def _compute_power_thresholds(
    counts: DataFrame, profile: ColumnProfile
) -> RiskThresholds:
    imputed_counts = counts.filter("column_name = 'frp'").withColumn(
        "value", coalesce("value", lit(profile.fill))
    )
    medium, high = column_quantiles(imputed_counts, POWER_THRESHOLD_QUANTILES).get(
        "frp", (None, None)
    )
    return medium, high


def _get_category_source_columns(df: DataFrame) -> dict[str, str]:
    """Map each categorical column of the preprocessed output to its source column in the input."""
    derived_from = {
        "estacao": find_date_column(df),
        "periodo_dia": "acq_time",
        RISK_COLUMN: find_risk_column(df),
    }
    candidates = {
        name: get_existing_columns(df, [derived_from.get(name), name])
        for name in ENCODED_COLUMNS
    }
    return {name: sources[0] for name, sources in candidates.items() if sources}


def _build_category_dictionary(
    counts: DataFrame,
    sources: dict[str, str],
    profiles: dict[str, ColumnProfile],
    thresholds: RiskThresholds,
    formats: Sequence[str],
) -> DataFrame:
    """Preprocess each distinct source value as its own row, then assign codes from the resulting category counts."""
    if not sources:
        return create_local_df(counts.sparkSession, [], DICTIONARY_SCHEMA)
    source_exprs = [
        f"{'text' if profiles[name].kind == TEXT else 'value'} AS {name}"
        for name in sources.values()
    ]
    values_df = counts.filter(col("column_name").isin(*sources.values())).selectExpr(
        "column_name", "n", *source_exprs
    )
    when_clauses = " ".join(
        f"WHEN '{source}' THEN named_struct('column_name', '{name}', 'value', string({name}))"
        for name, source in sources.items()
    )
    features_df = derive_features(
        parse_dates(impute(values_df, profiles), formats), thresholds
    )
    categories_df = features_df.selectExpr(
        f"CASE column_name {when_clauses} END AS category", "n"
    )
    return assign_category_codes(categories_df.select("category.*", "n"))
