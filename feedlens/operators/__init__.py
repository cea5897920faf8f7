"""DataFrame -> DataFrame steps that the queries and jobs are made of."""
