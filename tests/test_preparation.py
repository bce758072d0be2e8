from datetime import date, datetime

import pytest

from emberline.jobs.prepare import prepare_table
from emberline.jobs.run_folder import RunFolder
from emberline.models.forest import classifier_input, encode_target
from emberline.models.preparation import FittedPreprocessor
from emberline.operators import cleaning, features
from emberline.operators.encoding import label_encode
from emberline.runtime.frames import create_local_df
from emberline.sources.tables import read_table
from tests.support import rows

pytestmark = pytest.mark.concurrent


def column(spark, schema, values):
    return create_local_df(spark, [(value,) for value in values], schema)


def fit_transform(df):
    return FittedPreprocessor.fit(df).transform(df)


def test_detects_duplicates_with_extreme_ids_and_without_id_column(spark):
    ids = [
        -(2**63),
        -65,
        -64,
        -1,
        -1,
        0,
        63,
        63,
        64,
        2**63 - 1,
        2**63 - 1,
        *range(128, 192),
    ]
    df = create_local_df(
        spark,
        [(i, "x" if i else None) for i in ids] + [(63, "y")],
        "detection_id bigint, s string",
    )
    assert rows(cleaning.deduplicate_and_drop_id(df)) == rows(
        cleaning.deduplicate(df).select("s")
    )
    assert rows(cleaning.duplicate_report(df)) == [(76, 73, 3)]
    assert rows(cleaning.duplicate_report(df.select("s"))) == [(76, 3, 73)]


def test_imputation_interpolates_median_and_breaks_mode_ties_by_smallest_value(spark):
    df = create_local_df(
        spark,
        [(1, "Terra"), (2, "Aqua"), (3, "Terra"), (10, "Aqua"), (None, None)],
        "confidence int, satellite string",
    )
    assert cleaning.impute_median(df).collect()[-1] == (2.5, None)
    assert cleaning.impute_mode(df).collect()[-1] == (None, "Aqua")


def test_risk_falls_back_to_frp_quantiles_without_brightness(spark):
    df = column(spark, "frp double", [1.0, 2.0, 3.0, 10.0])
    assert features.compute_power_thresholds(df) == (1.99, 2.98)
    assert [row.nivel_risco for row in features.classify_risk(df).collect()] == [
        "Baixo",
        "Médio",
        "Alto",
        "Alto",
    ]


def test_label_codes_are_contiguous_when_class_is_absent(spark):
    encoded_df = label_encode(
        column(spark, "level string", ["Médio", "Baixo", None]), ["level"]
    )
    assert [row.level_enc for row in encoded_df.collect()] == [1, 0, 2]


def test_target_is_encoded_after_dropping_incomplete_rows(spark):
    records = [
        (1, 400.0, "bad date"),
        (2, 300.0, "2024-01-01"),
        (3, 350.0, "2024-01-01"),
    ]
    df = fit_transform(
        create_local_df(
            spark, records, "detection_id bigint, brightness double, acq_date string"
        )
    )
    assert rows(df.select("nivel_risco", "nivel_risco_enc")) == [
        ("Alto", 0),
        ("Baixo", 1),
        ("Médio", 2),
    ]
    assert rows(encode_target(classifier_input(df)).select("nivel_risco", "label")) == [
        ("Baixo", 0),
        ("Médio", 1),
    ]


def test_constant_column_scales_to_zero(spark):
    df = create_local_df(
        spark, [(10.0, 5.0), (20.0, 5.0), (30.0, None)], "a double, b double"
    )
    scaled_df = features.minmax_scale(df, features.compute_value_ranges(df, ["a", "b"]))
    assert [row[2:] for row in scaled_df.collect()] == [
        (0.0, 0.0),
        (0.5, 0.0),
        (1.0, None),
    ]


def test_date_and_string_columns_are_preprocessed_identically(spark):
    dates = [date(2024, 1, 1), date(2024, 7, 7), date(2024, 7, 7), None]
    string_df = column(spark, "date string", [day and day.isoformat() for day in dates])
    assert rows(fit_transform(column(spark, "date date", dates))) == rows(
        fit_transform(string_df)
    )


def test_fallback_date_formats_are_tried_in_order(spark):
    raw_df = column(
        spark, "acq_date string", ["2023-08-17", "17/08/2023", "20230817", "30/02/2023"]
    )
    parsed_df = features.parse_dates(raw_df, ["dd/MM/yyyy", "yyyyMMdd"])
    assert [row.acq_date for row in parsed_df.collect()] == [date(2023, 8, 17)] * 3 + [
        None
    ]


def test_date_formats_require_exact_match_and_support_time(spark):
    values = [
        "17.08.2023 09:30",
        "7.08.2023 09:30",
        "17x08.2023 09:30",
        "17.08.2023 09:30 ",
    ]
    raw_df = column(spark, "datetime string", values)
    parsed_df = features.parse_dates(raw_df, ["dd.MM.yyyy HH:mm"])
    assert [row.datetime for row in parsed_df.collect()] == [
        datetime(2023, 8, 17, 9, 30),
        None,
        None,
        None,
    ]
    with pytest.raises(ValueError, match="date format"):
        features.parse_dates(raw_df, ["dd/MM/yy"])


def test_date_formats_are_saved_and_used_for_label_encoding(spark, tmp_path):
    archive_df = column(spark, "acq_date string", ["2024/01/31", "2024/07/01"])
    FittedPreprocessor.fit(archive_df, ["yyyy/MM/dd"]).save(str(tmp_path))
    result_df = FittedPreprocessor.load(spark, str(tmp_path)).transform(
        column(spark, "acq_date string", ["2025/02/03"])
    )
    assert rows(result_df.select("acq_date", "estacao", "estacao_enc")) == [
        (date(2025, 2, 3), "Verão", 1)
    ]


def test_profile_counts_invalid_values_and_ignores_nulls(spark):
    schema = "acq_date string, acq_time int, latitude double, longitude double, frp double, confidence int"
    records = [
        ("2024-02-29", 2359, -35.0, -28.0, 0.1, 100),
        ("2023-02-29", 1375, 0.0, 0.0, 0.0, 101),
        (None,) * 6,
    ]
    profile_df = cleaning.invalid_value_profile(
        create_local_df(spark, [*records, ("2024-09", 0, None, 0.0, 5.0, 0)], schema)
    )
    assert rows(profile_df) == [
        ("bad_confidence", 1, 25.0),
        ("bad_date", 2, 50.0),
        ("bad_time", 1, 25.0),
        ("no_power", 1, 25.0),
        ("off_the_map", 1, 25.0),
    ]


@pytest.mark.parametrize(
    ("dropped", "skipped"),
    [
        (["acq_time"], {"hora", "periodo_dia", "periodo_dia_enc"}),
        (["acq_date"], {"mes", "ano", "dia_semana", "estacao", "estacao_enc"}),
        (
            ["brightness", "frp"],
            {"nivel_risco", "nivel_risco_enc", "brightness_norm", "frp_norm"},
        ),
    ],
)
def test_features_are_skipped_when_source_columns_are_missing(
    spark, awkward_dir, dropped, skipped
):
    df = read_table(spark, awkward_dir, "detections")
    assert set(fit_transform(df).columns) - set(
        fit_transform(df.drop(*dropped)).columns
    ) == {*dropped, *skipped}


def test_prepare_table_preserves_unknown_columns_and_writes_report(spark, tmp_path):
    records = [
        (float("nan"), "x", 1),
        (None, "x", 1),
        (380.0, None, 3),
        (380.0, "x", 3),
        (390.0, "y", None),
    ]
    run = RunFolder(spark, str(tmp_path))
    for _ in range(2):
        prepared_df = prepare_table(
            run,
            create_local_df(
                spark, records, "brightness double, `op. note` string, `n.1` int"
            ),
        )
    assert rows(prepared_df.select("brightness", "`op. note`", "`n.1`")) == [
        (380.0, "x", 1.0),
        (380.0, "x", 3.0),
        (380.0, "x", 3.0),
        (390.0, "y", 3.0),
    ]
    assert prepared_df.select("detection_id").distinct().count() == 4
    assert run.read_report("prepare") == {
        "rows_read": 5,
        "repeats_removed": 1,
        "nulls": {"brightness": 1, "op. note": 1, "n.1": 1},
        "rows_written": 4,
        "columns": prepared_df.columns,
    }
