"""paysight: faceted salary analytics on Spark.

The library turns a table of salary-survey responses into the figures a
salary dashboard shows: filter option lists, multi-select filtering,
per-country outlier removal with inclusive interquartile fences, keyword
classification of job titles, KPIs, grouped means, shares, histograms,
top-k rankings, CSV import and export, upload parsing, batch evaluation of
saved views and streaming maintenance of the same results.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark SQL expressions, so rows stay on the cluster and
only results reach the driver.
"""

__version__ = "0.1.0"
