"""Labels and codes used in the expenditure reports."""

# Expenditure stages, as spelled in the source reports.
COMMITTED = "Despesas Empenhadas"
VERIFIED = "Despesas Liquidadas"
PAID = "Despesas Pagas"
UNPROCESSED = "Inscrição de Restos a Pagar Não Processados"
VERIFIED_UNPAID = "Inscrição de Restos a Pagar Processados"

# A report's two grand totals: all budget functions, and payments between a municipality's own agencies.
FUNCTIONS_TOTAL = "Despesas Exceto Intraorçamentárias"
INTRA_BUDGET_TOTAL = "Despesas Intraorçamentárias"

# Prefix shared by most entity names.
ENTITY_PREFIX = "Prefeitura Municipal de "

# Mappings from report headers to string column names.
REQUIRED_HEADERS = {
    "Instituição": "entity",
    "UF": "state_code",
    "População": "population_text",
    "Coluna": "stage",
    "Conta": "account",
    "Valor": "amount_text",
}
OPTIONAL_HEADERS = {"Cod.Ente": "entity_code_text", "Observação": "remark"}

# Account levels. Each reports the same spending, so sum within one level to avoid double counting.
FUNCTION = "function"
SUBFUNCTION = "subfunction"
AGGREGATE = "aggregate"
UNKNOWN = "unknown"

# Budget function codes referenced by the standard reports.
ADMINISTRATION = "04"
SECURITY = "06"
HEALTH = "10"
EDUCATION = "12"
CITIZENS_RIGHTS = "14"
URBAN_WORKS = "15"
HOUSING = "16"

# Subfunction under which any budget function may record its administrative costs.
GENERAL_MANAGEMENT = "122"
