"""Models trained on payments: fraud scoring, flag weights, anomaly detection and segmentation."""
