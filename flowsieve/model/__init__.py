"""The variational autoencoder: scoring, distributed training, thresholds and evaluation."""
