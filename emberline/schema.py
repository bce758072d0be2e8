"""Column names, labels and constants shared across the library.

Derived columns and their labels are in Portuguese, the language of the reports' audience.
Category codes follow the sort order of the labels, so their spelling is part of the data model.
"""

ID_COLUMN = "detection_id"
RISK_COLUMN = "nivel_risco"
SEED = 42

# The twelve detection columns and their data types in the archive.
DETECTION_TYPES = {
    "latitude": "double",
    "longitude": "double",
    "brightness": "double",
    "scan": "double",
    "track": "double",
    "acq_date": "string",
    "acq_time": "int",
    "satellite": "string",
    "confidence": "int",
    "bright_t31": "double",
    "frp": "double",
    "daynight": "string",
}
DETECTION_COLUMNS = tuple(DETECTION_TYPES)

# The two column kinds distinguished during cleaning.
NUMERIC, TEXT = "numeric", "text"

# Source columns for the date and the risk level, in priority order.
DATE_SOURCE_COLUMNS = ("acq_date", "date", "datetime")
RISK_SOURCE_COLUMNS = ("brightness", "frp")

# Input columns for each step. Columns missing from a table are skipped.
SENSOR_READINGS = ("brightness", "frp", "bright_t31", "confidence", "scan", "track")
SUMMARY_READINGS = ("brightness", "frp", "confidence", "bright_t31")
ENCODED_COLUMNS = ("estacao", "periodo_dia", RISK_COLUMN, "daynight", "satellite")
SCALED_COLUMNS = (
    "brightness",
    "frp",
    "bright_t31",
    "confidence",
    "latitude",
    "longitude",
)
FOREST_FEATURES = (
    *SENSOR_READINGS,
    "mes",
    "hora",
    "estacao_enc",
    "periodo_dia_enc",
    "daynight_enc",
)
ZONE_FEATURES = ("latitude", "longitude", "brightness", "frp")

# Data types of the known columns after preprocessing.
PREPARED_TYPES = {
    **{
        name: "string" if dtype == "string" else "double"
        for name, dtype in DETECTION_TYPES.items()
    },
    **{"acq_date": "date", "date": "date", "datetime": "timestamp_ntz"},
    **dict.fromkeys(("mes", "ano", "dia_semana", "hora"), "int"),
    **dict.fromkeys((ID_COLUMN, "estacao", "periodo_dia", RISK_COLUMN), "string"),
    **{f"{name}_enc": "int" for name in ENCODED_COLUMNS},
    **{f"{name}_norm": "double" for name in SCALED_COLUMNS},
}

# Risk levels and the lower bounds of medium and high, in kelvin or as quantiles of fire radiative power (FRP).
LOW, MEDIUM, HIGH = RISK_LEVELS = ("Baixo", "Médio", "Alto")
BRIGHTNESS_THRESHOLDS = (340.0, 370.0)
POWER_THRESHOLD_QUANTILES = (0.33, 0.66)

# Labels shown in reports, in display order. Seasons are those of the southern hemisphere.
SEASONS = ("Verão", "Outono", "Inverno", "Primavera")
DAY_PERIODS = ("Madrugada", "Manhã", "Tarde", "Noite")
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
MONTHS = tuple(range(1, 13))
ZONE_NAMES = ("Alta Intensidade", "Intensidade Moderada", "Baixa Intensidade")

# Map bounding box, in degrees.
MAP_LATITUDE_RANGE = (-35.0, 6.0)
MAP_LONGITUDE_RANGE = (-75.0, -28.0)

# Floating-point tolerance for comparisons against a computed boundary.
TOLERANCE = 1e-9
