"""donorcast: deciding whom to solicit in a charity appeal, as Spark jobs.

Sub-packages: ``sources`` (schemas, reading, writing), ``functions``
(column expressions), ``operators`` (DataFrame operators), ``plans``
(the jobs a data team runs) and ``streaming`` (Structured Streaming jobs).
"""
