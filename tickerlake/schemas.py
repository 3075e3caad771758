"""Explicit schemas of the raw and derived tables.

Raw CSV members are typed by header name against these declarations; columns a
member lacks come out null, and cells that do not parse become null.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, F = T.StringType(), T.DateType(), T.LongType(), T.DoubleType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATEMENT_FIELDS = [
    ("source_member", S), ("CNPJ_CIA", S), ("DT_REFER", D), ("VERSAO", L),
    ("DENOM_CIA", S), ("CD_CVM", L), ("GRUPO_DFP", S), ("MOEDA", S),
    ("ESCALA_MOEDA", S), ("ORDEM_EXERC", S), ("DT_INI_EXERC", D),
    ("DT_FIM_EXERC", D), ("CD_CONTA", S), ("DS_CONTA", S), ("VL_CONTA", F),
    ("ST_CONTA_FIXA", S),
]
STATEMENTS = _schema(*STATEMENT_FIELDS)

SECURITY_FIELDS = [
    ("CNPJ_Companhia", S), ("Data_Referencia", D), ("Versao", L), ("ID_Documento", L),
    ("Nome_Empresarial", S), ("Valor_Mobiliario", S), ("Codigo_Negociacao", S),
    ("Mercado", S), ("Segmento", S), ("Data_Inicio_Negociacao", D),
    ("Data_Fim_Negociacao", D), ("Data_Inicio_Listagem", D), ("Data_Fim_Listagem", D),
]
SECURITIES = _schema(*SECURITY_FIELDS)

CAPITAL_FIELDS = [
    ("CNPJ_Companhia", S), ("Data_Referencia", D), ("Versao", L), ("ID_Documento", L),
    ("Tipo_Capital", S), ("Data_Autorizacao_Aprovacao", D), ("Valor_Capital", F),
    ("Quantidade_Acoes_Ordinarias", L), ("Quantidade_Acoes_Preferenciais", L),
    ("Quantidade_Total_Acoes", L),
]
CAPITAL = _schema(*CAPITAL_FIELDS)

# Field names of one daily bar in a price payload, in payload order, with the
# column each one becomes.
BAR_FIELDS = [
    ("1. open", "open"), ("2. high", "high"), ("3. low", "low"), ("4. close", "close"),
    ("5. adjusted close", "adjusted_close"), ("6. volume", "volume"),
    ("7. dividend amount", "dividend_amount"), ("8. split coefficient", "split_coefficient"),
]
BAR_COLUMNS = [c for _, c in BAR_FIELDS]
PRICE_COLUMNS = ["STOCK", "date"] + BAR_COLUMNS
PRICES = _schema(("STOCK", S), ("date", D), *((c, L if c == "volume" else F) for c in BAR_COLUMNS))
PRICE_HISTORY = T.StructType([*PRICES.fields, *_schema(("fetched_at", T.TimestampNTZType()), ("path", S)).fields])
SERIES_KEY = "Time Series (Daily)"

ACCOUNT_COLUMNS = ["statement", "DT_REFER", "CNPJ", "CD_CVM", "CD_CONTA", "DS_CONTA", "VL_CONTA"]
INDICATORS = [
    "RECEITA", "LUCRO", "ATIVO_TOTAL", "ATIVO_CIRCULANTE",
    "PASSIVO_TOTAL", "PASSIVO_CIRCULANTE", "PATRIMONIO_LIQUIDO",
]
INDICATOR_COLUMNS = ["DT_REFER", "CNPJ", "CD_CVM"] + INDICATORS
INDICATOR_SHARE_COLUMNS = INDICATOR_COLUMNS + ["QUARTER", "YEAR", "TOTAL_STOCKS"]
PANEL_COLUMNS = (
    ["CNPJ", "STOCK", "SEGMENTO", "DT_REFER", "CD_CVM"] + INDICATORS
    + ["QUARTER", "YEAR", "TOTAL_STOCKS", "PRICE"]
)
