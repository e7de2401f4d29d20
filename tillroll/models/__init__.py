"""Models trained with Spark MLlib: customer segments, payment failure, recommendations, demand."""
