"""Edge cases of the filing rules on small rows built here."""

from __future__ import annotations

import datetime as dt

from tickerlake import schemas
from tickerlake.plans import filings, panel

D = dt.date


def _statements(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(schemas.STATEMENTS.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in schemas.STATEMENTS.fieldNames()))
    return spark.createDataFrame(full, schemas.STATEMENTS)


def _dre(**kw):
    row = {"source_member": "itr_cia_aberta_DRE_con_2024.csv", "CNPJ_CIA": "C1", "DT_REFER": D(2024, 6, 30),
           "CD_CVM": 1, "CD_CONTA": "3.01", "DS_CONTA": "Receita", "ESCALA_MOEDA": "UNIDADE"}
    row.update(kw)
    return row


def test_quarter_beats_year_to_date_then_latest_version(spark):
    rows = [_dre(DT_INI_EXERC=D(2024, 1, 1), VERSAO=3, VL_CONTA=9.0),
            _dre(DT_INI_EXERC=D(2024, 4, 1), VERSAO=1, VL_CONTA=1.0),
            _dre(DT_INI_EXERC=D(2024, 4, 1), VERSAO=2, VL_CONTA=2.0),
            _dre(CD_CONTA="3.02", DT_INI_EXERC=D(2024, 4, 1), VERSAO=None, VL_CONTA=5.0)]
    got = [(r.CD_CONTA, r.VL_CONTA) for r in filings.trusted_accounts(_statements(spark, rows)).collect()]
    assert got == [("3.01", 2.0)]


def test_scaling_only_for_exact_thousands(spark):
    rows = [_dre(CD_CONTA=c, ESCALA_MOEDA=s, DT_INI_EXERC=D(2024, 4, 1), VERSAO=1, VL_CONTA=2.5)
            for c, s in [("3.99.01", "MIL"), ("3.99.02", "mil"), ("3.99.03", None)]]
    got = {r.CD_CONTA: r.VL_CONTA for r in filings.trusted_accounts(_statements(spark, rows)).collect()}
    assert got == {"3.99.01": 2500.0, "3.99.02": 2.5, "3.99.03": 2.5}


def _security(**kw):
    row = dict.fromkeys(schemas.SECURITIES.fieldNames())
    row.update({"CNPJ_Companhia": "C1", "Data_Referencia": D(2024, 1, 1), "Mercado": "Bolsa", "Segmento": "NM"})
    row.update(kw)
    return tuple(row[c] for c in schemas.SECURITIES.fieldNames())


def test_security_types_are_case_and_accent_sensitive(spark):
    rows = [_security(Valor_Mobiliario=v, Codigo_Negociacao=f"T{i:03d}3") for i, v in
            enumerate(["Obrigações Ações", "Unit", "Units", "AÇÕES ORDINÁRIAS", "Acoes PN"])]
    df = spark.createDataFrame(rows, schemas.SECURITIES)
    kept = sorted(r.Valor_Mobiliario for r in filings.equity_security_filter(df).collect())
    assert kept == ["Acoes PN", "Obrigações Ações", "Unit"]


def test_delisted_latest_record_removes_the_security_and_lengths_count(spark):
    rows = [_security(Valor_Mobiliario="Ações Ordinárias", Codigo_Negociacao="ABCD3", Data_Referencia=D(2023, 1, 1)),
            _security(Valor_Mobiliario="Ações Ordinárias", Codigo_Negociacao="ABCD3", Data_Referencia=D(2024, 1, 1),
                      Data_Fim_Negociacao=D(2024, 6, 1)),
            _security(Valor_Mobiliario="Ações Preferenciais", Codigo_Negociacao="ABC4"),
            _security(Valor_Mobiliario="Unit", Codigo_Negociacao="ABC11 "),
            _security(Valor_Mobiliario="Ações ON", Codigo_Negociacao="ABCD11 ")]
    got = [r.STOCK for r in filings.trusted_tickers(spark.createDataFrame(rows, schemas.SECURITIES)).collect()]
    assert got == ["ABC11 "]


def _acc(statement, code, label, value, date=D(2024, 6, 30)):
    return (statement, date, "C1", 1, code, label, value)


def test_one_row_feeds_two_indicators_and_labels_normalise(spark):
    rows = [_acc("bpp", "2", " Patrimônio Líquido\t", 50.0), _acc("bpp", "2.01", "Passivo", 20.0),
            _acc("dre", "3.01", "Receita", 7.0), _acc("dre", "3.11", "LUCRO OU PREJUÍZO LÍQUIDO DO PERÍODO", 3.0),
            _acc("bpp", "2.03", "Patrimônio Líquido", 99.0)]
    df = spark.createDataFrame(rows, "statement string, DT_REFER date, CNPJ string, CD_CVM bigint, CD_CONTA string, "
                                     "DS_CONTA string, VL_CONTA double")
    row = panel.financial_indicators(df).collect()[0]
    assert (row.PASSIVO_TOTAL, row.PATRIMONIO_LIQUIDO, row.PASSIVO_CIRCULANTE) == (50.0, 50.0, 20.0)
    assert (row.RECEITA, row.LUCRO, row.ATIVO_TOTAL) == (7.0, 3.0, None)


def test_count_filed_between_statements_carries_to_the_next(spark):
    ind = spark.createDataFrame(
        [(D(2023, 9, 30), "C1", 1), (D(2024, 3, 31), "C1", 1)], "DT_REFER date, CNPJ string, CD_CVM bigint")
    for n in schemas.INDICATORS:
        ind = ind.withColumn(n, ind.CD_CVM.cast("double"))
    shares = spark.createDataFrame([("C1", D(2023, 9, 1), 1, 1, 10), ("C1", D(2023, 12, 1), 1, 1, 20)],
                                   "CNPJ string, DT_REFER date, ON_STOCKS bigint, PN_STOCKS bigint, TOTAL_STOCKS bigint")
    got = [(str(r.DT_REFER), r.TOTAL_STOCKS) for r in panel.indicators_with_shares(ind, shares).orderBy("DT_REFER").collect()]
    assert got == [("2023-09-30", 10), ("2024-03-31", 10)]


def test_refined_keeps_each_row_once_for_a_two_ticker_company(spark):
    acc = spark.createDataFrame([_acc("bpa", "1", "Ativo", 1.0)], "statement string, DT_REFER date, CNPJ string, "
                                "CD_CVM bigint, CD_CONTA string, DS_CONTA string, VL_CONTA double")
    active = spark.createDataFrame([("C1", 1, D(2024, 1, 1), "NM", "ABCD3"), ("C1", 1, D(2024, 1, 1), "NM", "ABCD4")],
                                   "CNPJ string, CD_CVM bigint, DT_REFER date, SEGMENTO string, STOCK string")
    assert filings.refined_accounts(acc, active).count() == 1
