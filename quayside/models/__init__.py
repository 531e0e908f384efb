"""Models trained on stored data to flag deliveries that pass validation but are anomalous or already seen."""
