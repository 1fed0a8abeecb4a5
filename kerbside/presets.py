"""Encodings, feature lists and classification tasks for the traffic stop analysis.

Operators take these as arguments, so supporting another record type only requires new presets.
"""

from dataclasses import dataclass

from kerbside.functions.encoders import (
    Codebook,
    DayPartEncoder,
    LeadingCodeEncoder,
    LookupEncoder,
    YearRangeEncoder,
)

HOME_STATE = "MD"

# Fields with Yes/No values.
FLAG_FIELDS = (
    "accident",
    "belts",
    "personal_injury",
    "property_damage",
    "fatal",
    "commercial_license",
    "hazmat",
    "commercial_vehicle",
    "alcohol",
    "work_zone",
    "contributed_to_accident",
)
FLAG_CODES = {"No": 0, "Yes": 1}

# Encoder for each encoded field. Stored centers and thresholds depend on these codes, so changes
# require refitting the models. Race "No" is a flag value shifted there by an extra delimiter.
CODEBOOK: Codebook = {
    "time_of_stop": DayPartEncoder({range(0, 6): 0, range(6, 12): 1, range(12, 24): 2}),
    "vehicle_type": LeadingCodeEncoder(highest_first_digit=2),
    "year": YearRangeEncoder(first=1940, last=2017, fill=2001),
    "race": LookupEncoder(
        {
            "WHITE": 0,
            "ASIAN": 1,
            "BLACK": 2,
            "OTHER": 3,
            "No": 4,
            "NATIVE AMERICAN": 5,
            "HISPANIC": 6,
        }
    ),
    "gender": LookupEncoder({"M": 0, "F": 1}),
    "violation_type": LookupEncoder({"Citation": 0, "Warning": 1}),
    **{field: LookupEncoder(FLAG_CODES) for field in FLAG_FIELDS},
}

# Free-text fields, indexed by frequency instead of a fixed lookup.
DICTIONARY_FIELDS = (
    "color",
    "location",
    "make",
    "model",
    "driver_city",
    "driver_state",
    "dl_state",
)

# Text fields reported with each record's cluster assignment.
REPORT_FIELDS = ("race", "gender", "vehicle_type", "make", "model")

# Feature lists. The order determines each feature's position in vectors and centers.
BASE16 = (
    "time_of_stop",
    "vehicle_type",
    "year",
    "race",
    "gender",
    "violation_type",
    "contributed_to_accident",
    "accident",
    "belts",
    "property_damage",
    "fatal",
    "commercial_license",
    "hazmat",
    "commercial_vehicle",
    "alcohol",
    "work_zone",
)
GENDER16 = (
    "time_of_stop",
    "vehicle_type",
    "year",
    "race",
    "violation_type",
    "contributed_to_accident",
    "accident",
    "belts",
    "property_damage",
    "personal_injury",
    "fatal",
    "commercial_license",
    "hazmat",
    "commercial_vehicle",
    "alcohol",
    "work_zone",
)
ALT15 = (
    "time_of_stop",
    "vehicle_type",
    "year",
    "race",
    "contributed_to_accident",
    "accident",
    "belts",
    "personal_injury",
    "property_damage",
    "fatal",
    "commercial_license",
    "hazmat",
    "commercial_vehicle",
    "alcohol",
    "work_zone",
)
FEATURE_SETS = {"base16": BASE16, "gender16": GENDER16, "alt15": ALT15}
INDEX_COLUMNS = tuple(f"{field}_index" for field in DICTIONARY_FIELDS)
WIDE23 = BASE16 + INDEX_COLUMNS


@dataclass(frozen=True)
class ClassificationTask:
    """Binary classification task: use ``features`` to predict if ``target`` is ``positive_code``.

    ``class_names``, if given, are shown in place of the labels 0 and 1.
    """

    name: str
    target: str
    features: tuple[str, ...]
    positive_code: int = 1
    class_names: tuple[str, str] | None = None


INJURY_TASK = ClassificationTask("injury", "personal_injury", BASE16)
GENDER_TASK = ClassificationTask(
    "gender", "gender", GENDER16, class_names=("Male", "Female")
)
TASKS = (INJURY_TASK, GENDER_TASK)

SEED = 12345
HOLDOUT_FRACTION = 0.3
