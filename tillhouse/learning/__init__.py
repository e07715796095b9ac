"""Models trained on sales data: category classification, buyer segmentation, demand and product recommendations."""
