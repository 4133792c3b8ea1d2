"""canvass: survey cleaning and analysis on Spark DataFrames.

The package turns delivered questionnaire submissions into a validated,
de-duplicated survey table, cleans it (imputation, ordinal scores, quality
flags) and derives the descriptive and diagnostic report tables of a survey
dashboard.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
