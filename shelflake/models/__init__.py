"""Models trained on the sales table: forecasting, matching, segmentation and recommendations."""
