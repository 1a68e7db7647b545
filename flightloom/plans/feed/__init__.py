"""Loading and auditing the date-partitioned CSV feed."""
