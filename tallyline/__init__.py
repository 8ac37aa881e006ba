"""Request-fulfilment reporting across a sales hierarchy, on Apache Spark."""
