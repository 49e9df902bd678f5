"""Feature encoders and the two late-delivery models, trained with Spark's MLlib."""
