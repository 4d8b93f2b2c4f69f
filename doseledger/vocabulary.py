"""Codes, labels and default years for the immunization-financing domain."""

# Spending types: total and government expenditure on vaccines and on routine immunization.
SPENDING_TYPES = ("TEV", "GEV", "TERI", "GERI")

# Finance indicators: population, GDP, four kinds of health spending, health share of budget.
FINANCE_INDICATORS = (
    "LP",
    "NGDPD",
    "CHE_USD",
    "PHC_USD",
    "GGHED_USD",
    "EXT_USD",
    "GGHED_GGE",
)

# Macro export subject codes used to derive the fiscal indicators: expenditure, primary and overall
# balance (% of GDP), GDP per capita (constant, current prices), deflator, GDP per capita in USD.
FISCAL_SUBJECTS = (
    "GGX_NGDP",
    "GGXONLB_NGDP",
    "GGXCNL_NGDP",
    "NGDPRPC",
    "NGDPPC",
    "NGDP_D",
    "NGDPDPC",
)

# The surviving-infant population series and its first usable year.
INFANT_SOURCE = "UNPD2022"
INFANT_GENDER = "BOTH"
INFANT_COHORT = "SURVIVING_INFANT"
INFANT_FIRST_YEAR = 2011

# First and third doses of the three-dose DTP series.
FIRST_DOSE = "DTPCV1"
THIRD_DOSE = "DTPCV3"

# Coverage categories: WHO/UNICEF estimate, administrative dose counts, official country estimate.
ESTIMATED = "WUENIC"
ADMINISTRATIVE = "ADMIN"
OFFICIAL = "OFFICIAL"

# Display names for income groups and region codes, used when no label table is provided.
PUBLISHED_LABELS = {
    "Gavi low income": "Low Income",
    "Gavi low-middle income": "MIC (GAVI eligible)",
    "non-Gavi middle income": "MIC (GAVI ineligible)",
    "High income": "High Income",
    "AFR": "African Region",
    "AFRO": "African Region",
    "AMR": "Americas Region",
    "AMRO": "Americas Region",
    "EMR": "Eastern Mediterranean Region",
    "EMRO": "Eastern Mediterranean Region",
    "EUR": "European Region",
    "EURO": "European Region",
    "SEAR": "South-East Asian Region",
    "SEARO": "South-East Asian Region",
    "WPR": "Western Pacific Region",
    "WPRO": "Western Pacific Region",
}
UNKNOWN_LABEL = "Unknown"

# Defaults: years fetched from the API, first year kept from the macro export, base year of the
# real spending index, anchor year for prices and exchange rates, and year of the zero-dose count.
LANDED_YEARS = range(2018, 2026)
MACRO_FIRST_YEAR = 2011
BASE_YEAR = 2023
ANCHOR_YEAR = 2024
ZERO_DOSE_YEAR = 2022

# Column groups shared by most plans.
COUNTRY_YEAR = ["country_code", "year"]
COUNTRY_LABELS = ["country_code", "country", "region", "gavi"]
