"""Models trained on the accounting data: sales forecasting, repayment risk and customer segmentation."""
