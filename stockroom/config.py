"""Fixed vocabularies and thresholds of the inventory domain.

These values define the results: the reporting months and their order, the header aliases
used to map spreadsheet columns to the standard layout, the unit spellings that default to KG,
and the class thresholds of the KPI report.
"""

# Reporting months in calendar order; MARZO is not reported, so APRILE has ordinal 3.
MONTHS = ["GENNAIO", "FEBBRAIO", "APRILE", "MAGGIO", "GIUGNO", "LUGLIO", "AGOSTO"]

# Standard clean-table layout.
KEY_COLUMNS = ["code", "description", "mese_rif"]
QUANTITIES = ["stock", "real", "outgoing"]
TEXT_COLUMNS = ["code", "description", "uom", "mese_rif"]
STANDARD_COLUMNS = ["code", "description", "uom", "stock", "real", "outgoing", "mese_rif"]
SHEET_TARGETS = ["code", "description", "uom", "stock", "real", "outgoing"]

# Calendar months of the reporting months, in their order.
CALENDAR_MONTHS = [1, 2, 4, 5, 6, 7, 8]

# Header aliases per standard column, in priority order (exact pass first, then substrings).
HEADER_ALIASES = {
    "code": ["code", "codice", "item_code"],
    "description": ["description", "descrizione"],
    "uom": ["um", "uom", "unit_of_measure", "unit measure", "unit_measure"],
    "stock": ["giacenza", "stock_quantity", "stock_level", "total_quantity", "total_stock"],
    "real": ["reale", "real", "real_stock", "actual_quantity"],
    "outgoing": ["scaricare", "to_download", "withdrawal_quantity", "ship_outgoing", "stock_scarico"],
}

# Cell texts of a workbook that mean "no value", besides an empty cell; compared exactly.
MISSING_CELLS = [
    "", "NA", "N/A", "n/a", "<NA>", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
]

# Unit spellings (after upper-casing and trimming) that mean "unknown" and become the default.
DEFAULT_UNIT = "KG"
UNKNOWN_UNITS = ["PAGINA", "PAGES", "NAN", ""]

# Code spelling that means "no code" once letters and digits are kept.
MISSING_CODE = "NAN"

# KPI parameters.
PERIODS_PER_YEAR = 12
DAYS_PER_YEAR = 365
SAFETY_FACTOR = 0.5
TARGET_FACTOR = 1.5
SLOW_ROTATION = 0.2
FAST_ROTATION = 1.0

# Stock-level and rotation class labels.
UNDERSTOCK = "SOTTO-SCORTA"
OVERSTOCK = "OVERSTOCK"
OPTIMAL = "SCORTA OTTIMALE"
ROTATION_CLASSES = ["ALTA", "MEDIA", "BASSA", "NULLA"]

# Data-dictionary display settings.
EXAMPLES = 5
EXAMPLE_WIDTH = 25
TOP_VALUES = 10
PREVIEW_ROWS = 15

# Stage names of stock_files.
EXPORT, ORIGINAL, PREPARED = "export", "original", "prepared"
