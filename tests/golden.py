"""A small hand-made warehouse: raw rows whose cleaned results are known.

All rows are made up for the tests.  The crosswalk is the built-in one.
"""

from __future__ import annotations

import datetime as dt

from macrolens.sources.crosswalk import default_crosswalk
from macrolens.sources.raw import PROJECT_FIELDS, RAW_SCHEMAS

UNEMPLOYMENT_LOADED = dt.datetime(2024, 1, 1)
CPI_LOADED = dt.datetime(2024, 2, 1)
PROJECTS_LOADED = dt.datetime(2024, 3, 1)


def _project(oper_num, cntry_cd, cntry_nm, apprvl_dt, cost, status, **extra):
    row = dict.fromkeys(PROJECT_FIELDS)
    row.update(oper_num=oper_num, cntry_cd=cntry_cd, cntry_nm=cntry_nm, apprvl_dt=apprvl_dt,
               totl_cost_orig=cost, publc_sts_nm=status, **extra)
    return tuple(row[f] for f in PROJECT_FIELDS) + (PROJECTS_LOADED,)


PROJECTS = [
    _project("OP-1", "AR", "Argentina", "2020-03-05", "1000,50", "Implementación",
             orig_apprvd_useq_amnt="900,5", loc_cntrprt="100.5"),
    _project("OP-2", " ar ", "x", "07/04/2020", "2000", "Cerrado"),
    _project("OP-3", "AR", "Argentina", "07/04/2020 12:00:00 AM", "500", "Implementación"),
    _project("OP-4", "CH", "Chile", "2021-01-15", "1,234", "implementación"),
    _project("OP-5", "BR", "Brasil", "2020-06-01", "1,234.56", "Cerrado"),
    _project("OP-6", "BRA", "Brazil", "2020-05-05", "700", "Cerrado"),
    _project("OP-7", "RG", "Regional", "2020-01-01", "300", "Cerrado"),
    _project("OP-8", "NA", "Namibia", "2020-01-01", "10", "Cerrado"),
    _project("OP-9", "PE", "Peru", "2018-01-01", "50", "Cerrado"),
    _project("OP-10", "AR", "Argentina", "sin fecha", "60", "Cerrado"),
    tuple(PROJECT_FIELDS) + (PROJECTS_LOADED,),  # a header row landed as data
]

CPI = [
    ("Argentina", "ARG", "2019", "2019-12-31", "100", CPI_LOADED),
    ("Argentina", " ar ", "2020", "12/31/2020 01:00:00 PM", "142,5", CPI_LOADED),
    ("Argentina", "ARG", "FY2022", "2022-12-31", "285", CPI_LOADED),
    ("Argentina", "ARG", "2021-Q1", "2021-03-31", "150", CPI_LOADED),
    ("Argentina", "ARG", "FY2021", "12/31/2021 12:00:00 AM", "151", CPI_LOADED),
    ("Chile", "CHL", "2020", None, "0", CPI_LOADED),
    ("Chile", "CHL", "2021", None, "104", CPI_LOADED),
    (" France ", "FRA", "2020", "2020-12-31", "105", CPI_LOADED),
    ("Peru", "PER", "2020", None, "NA", CPI_LOADED),
    ("valor", "PER", "2020", None, "1", CPI_LOADED),
    ("country_name", "iso", "period", "date", "value", CPI_LOADED),
]

UNEMPLOYMENT = [
    ("Argentina", "ARG", "2020", "12/31/2020 01:00:00 PM", "11,5", UNEMPLOYMENT_LOADED),
    ("Chile", "CHL", "2021-Q1", "2021-03-31", "10", UNEMPLOYMENT_LOADED),
    ("Chile", "CH", "2021-Q2", "2021-06-30", " 9, 5", UNEMPLOYMENT_LOADED),
    ("Brazil", "bra", "2020", "unknown", "13.5", UNEMPLOYMENT_LOADED),
    (" Namibia ", "NA", "2020", None, "20", UNEMPLOYMENT_LOADED),
    ("Peru", " ", "2020", None, "7", UNEMPLOYMENT_LOADED),
    ("Peru", "PER", "2020", None, "NULL", UNEMPLOYMENT_LOADED),
    ("Peru", "PER", "anual", None, "7", UNEMPLOYMENT_LOADED),
]


def golden_tables(spark, projects=None, cpi=None, unemployment=None):
    """The raw tables of the scenario, optionally with rows replaced."""
    return {
        "proyectos_bid": spark.createDataFrame(projects if projects is not None else PROJECTS,
                                               RAW_SCHEMAS["proyectos_bid"]),
        "cpi_indice": spark.createDataFrame(cpi if cpi is not None else CPI,
                                            RAW_SCHEMAS["cpi_indice"]),
        "desempleo": spark.createDataFrame(unemployment if unemployment is not None
                                           else UNEMPLOYMENT, RAW_SCHEMAS["desempleo"]),
        "country_crosswalk": default_crosswalk(spark),
    }
