"""Take-off weight models, aircraft usage models and model evaluation."""
