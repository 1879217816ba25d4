"""Random forests for a car's price and remaining life: features, training, storage and evaluation."""
