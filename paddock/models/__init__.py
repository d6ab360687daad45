"""Winner models: features, missing values, fitting, judging and explaining."""
