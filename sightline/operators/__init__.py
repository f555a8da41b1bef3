"""Reports over the stored tables.

Each report comes as a DataFrame function (``top_species(sightings, taxa, ...)``)
and as a job that reads a snapshot folder first (``top_species_job(spark,
path, ...)``).  Where a report's result can be stated in SQL, the module also
holds that SQL as a constant (``*_SQL``), used by the tests as an independent
oracle.
"""
