"""Lazy DataFrame -> DataFrame building blocks of the cleaning and KPI jobs."""
