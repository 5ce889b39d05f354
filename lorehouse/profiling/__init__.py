"""Raw column profiling, approximate aggregations over large tables, and regression of weight on height."""
