"""Reports. Each takes a SparkSession and the source directory, and returns a DataFrame.

Unless a report states otherwise, all staged rows are counted, including duplicates and superseded
versions; a fiscal year starts on 1 September and is named for the year in which it ends; and
business days are Monday to Friday, excluding observed holidays.
"""
