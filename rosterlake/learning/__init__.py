"""Models trained on the player tables: propensity scoring, segmentation and entity resolution."""
