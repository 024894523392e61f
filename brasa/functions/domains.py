"""Fixed label domains of the reports, in report order.

The Portuguese labels are the ones the reports print, and their
spelling fixes the integer codes of the encoder, so they are kept verbatim.
"""

# Southern-hemisphere seasons in report order: summer, autumn, winter, spring.
SEASONS = ["Verão", "Outono", "Inverno", "Primavera"]

# Risk levels in report order: low, medium, high.
RISK_LEVELS = ["Baixo", "Médio", "Alto"]

# Periods of the day in time order: small hours, morning, afternoon, evening.
DAY_PERIODS = ["Madrugada", "Manhã", "Tarde", "Noite"]

# Short Portuguese month names, January to December.
MONTH_SHORT = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun",
               "Jul", "Ago", "Set", "Out", "Nov", "Dez"]

# Full Portuguese month names, January to December.
MONTH_FULL = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
              "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"]

# Names of the three intensity clusters, from the highest mean frp down.
CLUSTER_NAMES = ["Alta Intensidade", "Intensidade Moderada", "Baixa Intensidade"]

# Brightness temperature thresholds (K) of the medium and high risk levels.
MEDIUM_RISK_K = 340.0
HIGH_RISK_K = 370.0
