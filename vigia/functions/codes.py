"""The notification data contract: source columns, code sets and labels.

Column names and labels are those of the national notification extracts and of the
published marts; they are the data contract, so they stay in Portuguese.
"""

from __future__ import annotations

# The ten symptom code columns, in source order.
SYMPTOMS = [
    "FEBRE", "TOSSE", "GARGANTA", "DISPNEIA", "DIARREIA",
    "VOMITO", "DOR_ABD", "FADIGA", "PERD_OLFT", "PERD_PALA",
]

# The eleven comorbidity code columns, in source order.
COMORBIDITIES = [
    "CARDIOPATI", "HEMATOLOGI", "SIND_DOWN", "HEPATICA", "ASMA", "DIABETES",
    "NEUROLOGIC", "PNEUMOPATI", "IMUNODEPRE", "RENAL", "OBESIDADE",
]

# Care codes: admitted, intensive care, ventilatory support.
CARE = ["HOSPITAL", "UTI", "SUPORT_VEN"]

# Positive PCR and antigen tests.
LAB_TESTS = ["PCR_SARS2", "AN_SARS2"]

# Vaccination answer and the three dose codes.
DOSES = ["DOSE_1_COV", "DOSE_2_COV", "DOSE_REF"]
VACCINATION = ["VACINA_COV", *DOSES]

# Text columns of the source; every other source column is a 32-bit integer code.
TEXT_COLUMNS = ["NU_NOTIFIC", "DT_NOTIFIC", "SG_UF_NOT"]

# The 37 required source columns, in source order.
SOURCE_COLUMNS = [
    "NU_NOTIFIC", "DT_NOTIFIC", "SEM_NOT", "SG_UF_NOT", "NU_IDADE_N", "EVOLUCAO",
    *SYMPTOMS, "SATURACAO", *COMORBIDITIES, *CARE, *LAB_TESTS, *VACCINATION,
]
INT_COLUMNS = [c for c in SOURCE_COLUMNS if c not in TEXT_COLUMNS]

# Columns a feeder may omit; they are added as all NULL.
OPTIONAL_COLUMNS = [*SYMPTOMS, *COMORBIDITIES, *DOSES]

# Landing metadata carried with every bronze row.
LANDING_COLUMNS = ["row_id", "extract_file", "ingested_at"]

# Outcome codes: 1 cure and 9 ignored count as cases, 2 and 3 as deaths.
CASE_CODES = (1, 9)
DEATH_CODES = (2, 3)

# Allowed values of the coded columns (EVOLUCAO and SUPORT_VEN also allow 3).
DEFAULT_ALLOWED = (1, 2, 9)
ALLOWED_CODES = {"EVOLUCAO": (1, 2, 3, 9), "SUPORT_VEN": (1, 2, 3, 9)}
CODED_COLUMNS = [c for c in INT_COLUMNS if c not in ("SEM_NOT", "NU_IDADE_N")]

# Valid age range, inclusive.
AGE_MIN, AGE_MAX = 0, 120

# Age bands: (lower inclusive, upper exclusive, label); anything else is the default.
AGE_BANDS = [(0, 18, "menor"), (18, 60, "adulto")]
AGE_BAND_DEFAULT = "idoso"
AGE_BAND_LABELS = ["menor", "adulto", "idoso"]

# Vaccination status labels.
VACCINATION_LABELS = ["nao_vacinado", "parcial", "completo", "reforco", "ignorado"]

# The 27 two-letter state codes (26 states and the federal district).
STATE_CODES = [
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
]

# The states that border each state.
NEIGHBOURS = {
    state: others.split()
    for state, others in {
        "AC": "AM RO", "AL": "BA PE SE", "AM": "AC MT PA RO RR", "AP": "PA", "BA": "AL ES GO MG PE PI SE TO",
        "CE": "PB PE PI RN", "DF": "GO MG", "ES": "BA MG RJ", "GO": "BA DF MG MS MT TO", "MA": "PA PI TO",
        "MG": "BA DF ES GO MS RJ SP", "MS": "GO MG MT PR SP", "MT": "AM GO MS PA RO TO", "PA": "AM AP MA MT RR TO",
        "PB": "CE PE RN", "PE": "AL BA CE PB PI", "PI": "BA CE MA PE TO", "PR": "MS SC SP", "RJ": "ES MG SP",
        "RN": "CE PB", "RO": "AC AM MT", "RR": "AM PA", "RS": "SC", "SC": "PR RS", "SE": "AL BA",
        "SP": "MG MS PR RJ", "TO": "BA GO MA MT PA PI",
    }.items()
}

# Keys of the weekly marts.
WEEK, STATE, BAND, YEAR, STATUS = "SEM_NOT", "SG_UF_NOT", "FAIXA_ETARIA", "ANO", "VAC_COV_STATUS"
MART_KEYS = [WEEK, STATE, BAND]

# Columns silver appends to bronze, in order.
SILVER_DERIVED = [
    "ANO", "FAIXA_ETARIA", "QTD_SINTOMAS", "QTD_COMORBIDADES",
    "HOSPITALIZADO_BIN", "UTI_BIN", "SUPORT_VEN_BIN", "VAC_COV_STATUS",
]
