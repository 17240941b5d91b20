"""Column names, types and roles for hourly ICU records."""

from __future__ import annotations

from dataclasses import dataclass

VITALS = tuple("hr o2sat temp_c sbp map_bp dbp resp etco2".split())
LABS = tuple(
    """baseexcess hco3 fio2 ph paco2 sao2 ast bun alkalinephos calcium chloride creatinine
    bilirubin_direct glucose lactate magnesium phosphate potassium bilirubin_total troponini
    hct hgb ptt wbc fibrinogen platelets""".split()
)
MEASURES = VITALS + LABS

RECORD_TYPES = {
    **dict.fromkeys(MEASURES, "double"),
    "age": "double",
    "gender": "int",
    "unit1": "int",
    "unit2": "int",
    "hospadmtime": "double",
    "iculos": "int",
    "sepsislabel": "int",
}
RECORD_FIELDS = tuple(RECORD_TYPES)

# Column names as they appear in a patient file's header, in RECORD_FIELDS order.
FILE_HEADER = tuple(
    """HR O2Sat Temp SBP MAP DBP Resp EtCO2 BaseExcess HCO3 FiO2 pH PaCO2 SaO2 AST BUN Alkalinephos
    Calcium Chloride Creatinine Bilirubin_direct Glucose Lactate Magnesium Phosphate Potassium
    Bilirubin_total TroponinI Hct Hgb PTT WBC Fibrinogen Platelets Age Gender Unit1 Unit2
    HospAdmTime ICULOS SepsisLabel""".split()
)

# Columns added by truncating and aligning a stay: its label, its anchor hour and each row's offset from the anchor.
LABEL = "label"
ANCHOR = "max_iculos"
OFFSET = "time_bm"
ALIGNMENT = (LABEL, ANCHOR, OFFSET)
PANEL_FIELDS = (*RECORD_FIELDS, "id", *ALIGNMENT)

# Labs whose rolling counts are model inputs.
WINDOW_LABS = ("baseexcess", "fio2", "ph", "paco2", "glucose", "lactate", "ptt")

DATASETS = ("train", "val", "test")

DEFAULT_WINDOW = 5
DEFAULT_LOOKBACK = 10


@dataclass(frozen=True)
class PanelSpec:
    """Column roles for a table of per-entity time series.

    ``key`` identifies the stay. ``order`` lists its sort columns: the time column first, then tie-breakers
    that give a total ordering. All of these are non-null. ``event`` is a row's binary outcome, needed
    only to truncate at onset. ``sparse`` lists up to 63 mostly null columns whose non-null values are counted.
    """

    key: str
    order: tuple[str, ...]
    event: str | None = None
    sparse: tuple[str, ...] = ()

    @property
    def time(self) -> str:
        return self.order[0]


FEED_SPEC = PanelSpec("id", ("iculos", "row_id"), "sepsislabel", LABS)
FILES_SPEC = PanelSpec("file_path", ("iculos", "line_no"), "sepsislabel", LABS)
STORED_INPUTS_SPEC = PanelSpec("id", ("iculos", "row_id"))
