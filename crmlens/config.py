"""Business constants and defaults shared by every job.

Channel names, sale-type spellings and profile labels are the values the
retail sales warehouse and the marketing team use, so they stay in
Portuguese exactly as stored.
"""

from __future__ import annotations

import datetime as dt

# Default parameters: start of the reporting window and the reporting date.
DEFAULT_CUTOFF = dt.date(2025, 1, 1)
DEFAULT_AS_OF = dt.date(2026, 5, 20)

# Record types of a sale line.
SALE = "V"
RETURN = "D"

# Channel names.
APP = "APP"
SITE = "SITE"
STORE = "LOJA FÍSICA"
TELESALES = "TELEVENDAS"
OTHER = "OUTROS"
CHANNELS = (APP, SITE, STORE, TELESALES, OTHER)

# Sale-type values per channel, compared exactly as stored (case, accents,
# Unicode form and spaces all count). WIDE is the documented telesales list,
# NARROW the shorter one some extracts use.
APP_TYPES = ("APP", "APP Tele Entrega")
SITE_TYPES = ("SITE", "SITE Tele Entrega")
STORE_TYPES = ("Venda Balcão", "Venda Caixa", "Auto Atendimento")
TELESALES_WIDE_TYPES = (
    "Venda Tele Entrega",
    "Tele Encaminhada Lojas",
    "Tele Vizinhança",
    "Venda Tele Entrega Central",
)
TELESALES_NARROW_TYPES = ("Venda Tele Entrega", "Tele Entrega Central")

WIDE = {APP: APP_TYPES, SITE: SITE_TYPES, STORE: STORE_TYPES, TELESALES: TELESALES_WIDE_TYPES}
NARROW = {APP: APP_TYPES, SITE: SITE_TYPES, STORE: STORE_TYPES, TELESALES: TELESALES_NARROW_TYPES}
TAXONOMIES = {"wide": WIDE, "narrow": NARROW}

# Omnichannel sides: physical stores against the two digital channels.
DIGITAL_TYPES = APP_TYPES + SITE_TYPES

# Omnichannel profile labels.
PROFILE_OMNI = "Omni (Loja + Digital)"
PROFILE_STORE = "Somente Loja Física"
PROFILE_DIGITAL = "Somente Canais Digitais"
PROFILE_OTHER = "Outros"

# Customer type labels of the new-against-returning view.
NEW_CUSTOMER = "Novo Cliente"
RETURNING_CUSTOMER = "Recorrente"

# Portuguese three-letter month names, January to December.
PT_MONTHS = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# Report defaults.
DEFAULT_VIP_K = 500
DEFAULT_COHORT_BUDGET = 50000
DEFAULT_CALENDAR_START = dt.date(2025, 10, 1)
DEFAULT_CAC_START = dt.date(2025, 9, 1)
DEFAULT_MISSING_BUDGET_FROM = dt.date(2025, 12, 1)
DEFAULT_RISK_DAYS = 90
DEFAULT_CHURN_DAYS = 180
DEFAULT_AGE_EDGES = (18, 25, 35, 45, 55, 65, 101)
ADULT_AGE_MIN = 18
ADULT_AGE_MAX = 100

# RFM segment grid: (segment, recency scores, frequency scores). Checked in
# order; R = 5 is the most recent buyer.
RFM_GRID = (
    ("champions", (5,), (4, 5)),
    ("loyal", (3, 4), (4, 5)),
    ("potential loyalist", (4, 5), (2, 3)),
    ("new customers", (5,), (1,)),
    ("promising", (4,), (1,)),
    ("need attention", (3,), (3,)),
    ("about to sleep", (3,), (1, 2)),
    ("at risk", (1, 2), (3, 4, 5)),
    ("hibernating", (2,), (1, 2)),
    ("lost", (1,), (1, 2)),
)

# Value bands cut at the 50th, 80th and 95th percentiles of customer revenue.
CLV_BANDS = ((0.50, "baixo"), (0.80, "médio"), (0.95, "alto"))
CLV_TOP_BAND = "altíssimo"

# Repurchase bands by number of distinct sales.
ONE_TIMER = "one-timer"
OCCASIONAL = "occasional"
RECURRING = "recurring"
