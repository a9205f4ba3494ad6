"""DataFrame -> DataFrame builders: filters, dimensions, facts and reports."""
