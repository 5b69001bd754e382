"""Names, codes and feature lists of the converter shop. The operators know nothing of steel;
every plant-specific literal lives here.

Some operation names mix Cyrillic and Latin letters that look alike: the re-blow names end in
Latin ``t`` and Latin ``C``. Names are compared exactly, with no trimming or case folding.
"""

KEY = "NPLV"
YEAR = 2021

# operation names of the log (NOP): the main oxygen blow, the scrap charge, the two re-blows
BLOW = "Продувка"
SCRAP_CHARGE = "Завалка лома"
REBLOW_T = "Додувка на t"
REBLOW_C = "Додувка на C"

# casting route codes (plavka_NAPR_ZAD); anything else is null
CASTING_ROUTE_CODES = {"МНЛС": 1, "МНЛЗ": 2, "Изл": 3}
# lance type (plavka_TIPE_FUR): exactly this value is 1, anything else 2
LANCE_TYPE_CYLINDRICAL = "цилиндрическая"
# lance head (plavka_TIPE_GOL): the first listed substring found gives its code, else 0
LANCE_HEAD_CODES = [("5 сопловая", 1), ("4-сопл х54", 2)]

# scrap type codes (VDL) and additive codes (VDSYP) that get their own weight and share columns
SCRAP_CODES = [3, 4, 8, 13, 20, 23, 48, 49, 61, 63]
ADDITIVE_CODES = [11, 104, 119, 171, 344, 346, 397, 408, 442]

# blow signals after resampling, and their statistics prefix
BLOW_SIGNALS = ["RAS", "POL", "RAS_MUL_POL", "RAS_REL_POL"]

# off-gas channels
GAS_CHANNELS = ["V", "T", "O2", "N2", "H2", "CO2", "CO", "AR", "T_furmy_1", "T_furmy_2", "O2_pressure"]
GAS_COMPONENTS = ["O2", "N2", "H2", "CO2", "CO", "AR"]
GAS_MEAN_CHANNELS = ["V", "T", "T_rel", "O2", "N2", "H2", "CO2", "CO", "AR", "T_furmy_1", "T_furmy_2", "O2_pressure"]
GAS_LAST_CHANNELS = ["T", "T_rel", "V", "O2", "N2", "H2", "CO2", "CO", "AR"]

# hot-iron measurements copied into the feature row
IRON_VALUES = ["VES", "T", "SI", "MN", "S", "P", "CR", "NI", "CU", "V", "TI"]
# hot-iron features of the similar-heat search, in summation order
IRON_NEIGHBOUR_FEATURES = ["NPLV", "VES", "T", "SI", "MN", "S", "P"]

# similar-heat search: neighbours per query and heats without a result at the start
NEIGHBOURS = 10
WARM_UP = 250

# labels and their hit-rate tolerances (strict)
TARGETS = ["TST", "C"]
TOLERANCE = {"TST": 20.0, "C": 0.02}

# model settings: learning rate, tree budget, patience of early stopping, holdout share
LEARNING_RATE = 0.01
MAX_TREES = 10_000
PATIENCE = 100
FIT_SHARE = 0.8
SEED = 42

# inputs that the model treats as categories, with the codes their recodes produce
CATEGORICAL_FEATURES = ["plavka_NAPR_ZAD", "plavka_TIPE_FUR", "plavka_TIPE_GOL"]
CATEGORICAL_CODES = {
    "plavka_NAPR_ZAD": sorted(CASTING_ROUTE_CODES.values()),
    "plavka_TIPE_FUR": [1, 2],
    "plavka_TIPE_GOL": [0] + [code for _, code in LANCE_HEAD_CODES],
}

# named model inputs, in order; per-code scrap and additive weights and shares, and the
# operation-count columns, follow them (one per fitted code)
MODEL_FEATURES = [
    "VDL_SUM", "VDSYP_SUM",
    "NPLV_SUM_RAS", "NPLV_MEDIAN_RAS", "NPLV_MEAN_RAS", "NPLV_STD_RAS", "NPLV_MIN_RAS", "NPLV_MAX_RAS",
    "NPLV_SUM_POL", "NPLV_MEDIAN_POL", "NPLV_MEAN_POL", "NPLV_STD_POL", "NPLV_MIN_POL", "NPLV_MAX_POL",
    "NPLV_SUM_RAS_MUL_POL", "NPLV_MEDIAN_RAS_MUL_POL", "NPLV_MEAN_RAS_MUL_POL", "NPLV_STD_RAS_MUL_POL",
    "NPLV_MIN_RAS_MUL_POL", "NPLV_MAX_RAS_MUL_POL",
    "NPLV_SUM_RAS_REL_POL", "NPLV_MEDIAN_RAS_REL_POL", "NPLV_MEAN_RAS_REL_POL", "NPLV_STD_RAS_REL_POL",
    "NPLV_MIN_RAS_REL_POL", "NPLV_MAX_RAS_REL_POL",
    "NPLV_total_seconds", "NPLV_TIME_SINCE_LAST",
    "plavka_NAPR_ZAD", "plavka_TIPE_FUR", "plavka_TIPE_GOL", "plavka_ST_FURM", "plavka_ST_GOL", "plavka_NMZ",
    "SI", "MN", "S", "P", "CR", "NI", "CU", "V", "TI", "CHUGUN_SINCE_ZAME_SECONDS", "T",
    "VES_CHUGUN_REL_LOM", "VES_CHUGUN_REL_SIP", "T_CHUGUN_REL_GAS", "T_GAS_DELTA_SINCE_ZAMER",
    "T_last_gas", "V_last_gas", "O2_last_gas", "N2_last_gas", "H2_last_gas", "CO2_last_gas", "CO_last_gas",
    "AR_last_gas",
    "O2_mean_gas", "N2_mean_gas", "H2_mean_gas", "CO2_mean_gas", "CO_mean_gas", "AR_mean_gas",
    "T_furmy_1_mean_gas", "T_furmy_2_mean_gas", "O2_pressure_mean_gas",
    "V_sum_gas", "T_rel_last_gas", "T_mean_gas", "T_rel_mean_gas", "V_mean_gas",
    "O2_V_SUM_PRODUVKA", "N2_V_SUM_PRODUVKA", "H2_V_SUM_PRODUVKA", "CO2_V_SUM_PRODUVKA", "CO_V_SUM_PRODUVKA",
    "AR_V_SUM_PRODUVKA",
    "MAIN_FURMA",
    "PLAVKI_O2", "TIME_FROM_PLAVKI_TO_PRODUV", "TIME_FROM_START_TO_PRODUV", "OPERATIONS_COUNT_TO_PRODUV",
]
