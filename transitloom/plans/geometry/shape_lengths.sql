FROM measured_shapes
