"""Batch jobs, organized by domain.

Each module has three kinds of members:

* table definitions, which declare what is stored;
* DataFrame transformations, which contain the business logic and access neither the sources nor
  the warehouse;
* jobs, which read the sources, apply the transformations, load the warehouse and return the result.

A ``.sql`` file next to a module computes the same result in DuckDB SQL, as an independent check.
"""
