"""Whole jobs composed from the operators: the warehouse load, the reports and the
range dashboard, plus one entry function per named job taking ``(spark, folder)``."""
