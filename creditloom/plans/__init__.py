"""Predefined jobs. Each takes a SparkSession and the loan book directory, and returns a DataFrame.

Date-dependent jobs take ``as_of``. Jobs that write tables, models or reports take an ``output``
directory, which defaults to temporary storage that lasts until the application exits.

Jobs expressible in plain SQL have a reference query in ``sql/<job>.sql``; see :mod:`.statements`.
"""
