"""Jobs: one function per query, each taking (spark, tables_dir) and returning a DataFrame.

``tables_dir`` is a folder of Parquet tables named after the inputs (``flu_reports``,
``outbreak_news``, ``country_lookup``, ...).  Jobs that store results write below
``epiweave.session.store_dir``.
"""
