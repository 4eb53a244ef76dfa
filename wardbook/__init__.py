"""Hospital readmission analytics on Apache Spark: load, model, test, report and stream inpatient stays."""

__version__ = "0.1.0"
