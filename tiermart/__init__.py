"""tiermart: a layered sales warehouse on Spark.

Six CRM and ERP feeds are loaded into bronze, cleansed into silver and modelled
as a gold star schema, then analysed: quality checks, exploration, rankings,
trends, segments and customer and product reports. Entry points live in
``tiermart.jobs``; the composable plans in ``tiermart.plans``.
"""
